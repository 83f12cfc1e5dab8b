"""Helpers for generating Spark SQL expressions."""


def bind(body: str, /, **bindings: str) -> str:
    """Wrap ``body`` in let-bindings that are each evaluated once per row. A binding may reference earlier ones."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def struct_of(**fields: str) -> str:
    """Build a ``named_struct`` expression from the given fields."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in fields.items())
        + ")"
    )


def prefix_scan(array_expr: str, combine: str) -> str:
    """Build the cumulative sum or maximum of an array of non-negative integers.

    ``combine`` is a format string such as ``{} + {}``. The scan takes log n passes, doubling the stride each time.
    Appending one element at a time would copy the array n times.
    """
    passes = "sequence(0, int(log2(greatest(size(scanned), 1))))"
    combined = combine.format(
        "item", "coalesce(get(so_far, place - shiftleft(1, pass)), 0)"
    )
    scan = f"aggregate({passes}, scanned, (so_far, pass) -> transform(so_far, (item, place) -> {combined}))"
    return bind(scan, scanned=array_expr)
