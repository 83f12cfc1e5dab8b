"""Mix sources to target weights, apportioning fixed-size blocks of words with the Sainte-Laguë method.

Every step runs on DataFrames, so mixing scales to any number of sources and tolerates heavily skewed source sizes.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.draws import DEFAULT_SEED, random_bits
from wardline.llm.frames import (
    broadcast_or_salted_join,
    restore_input_columns,
    alias_input_columns,
    checkpoint_and_cleanup,
    tie_breaker,
    with_text,
)
from wardline.llm.words import SPACE_PATTERN, WORD_PATTERN
from wardline.operators.groups import with_group_aggregates
from wardline.operators.ordering import with_running_sums

MIX_COLUMNS = (
    "size",
    "source_size",
    "target",
    "taken",
    "copies",
    "excerpt_start",
    "excerpt_words",
)


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``share`` times the corpus size that samples each word at most ``max_epochs`` times.

    ``weights`` is either a mapping from source to weight (None is the null source; unlisted sources get 0) or a
    sequence assigned round-robin to the sources in code point order, nulls last. Quotas are allocated in blocks of
    ``block_words`` words, and each source is processed in shards of about ``shard_words`` words.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: int = 1
    block_words: int = 32
    shard_words: int = 2**18
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(*weights, self.share) < 0
            or min(self.max_epochs, self.block_words, self.shard_words) < 1
        ):
            raise ValueError(f"{self} is out of range")


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add columns describing how much of each document is sampled into the mix.

    Each source's ``target`` is its weighted share of the mix, capped at ``max_epochs`` times its ``source_size``.
    Any excess is redistributed to the other sources by weight. Blocks are apportioned to sources by target, then to
    each source's shards by size. A shard is repeated for as many full epochs as its quota allows. The remainder is
    a seeded contiguous range of blocks over a seeded ordering of its documents, which splits at most two of them.

    A document of ``size`` words contributes ``copies`` full copies plus ``excerpt_words`` words starting at
    ``excerpt_start``, for a total of ``taken`` words. Null text has size 0, and null is treated as a regular source.
    Duplicate rows and rows with null ids count as separate documents. A document never spans shards, however long.
    The result is independent of row order and partitioning: ties on id, source and text are broken by a hash of the
    other columns. Those columns pass through unless an output column has the same name. Empty input returns an
    empty DataFrame.
    """
    return restore_input_columns(_allocate_documents(docs, config), docs, MIX_COLUMNS)


def materialize_mix(
    docs: DataFrame, config: MixConfig, whole_documents: bool = False
) -> DataFrame:
    """Return one row, with the input columns, for each copy and excerpt allocated by ``mix_sources``.

    With ``whole_documents``, text is never truncated: an excerpt covering at least half a document becomes a full
    copy, and a shorter one is dropped. Documents with no words are never sampled.
    """
    has_extra_row = (
        "excerpt_words > 0 AND 2 * excerpt_words >= size"
        if whole_documents
        else "excerpt_words > 0"
    )
    is_whole = F.expr(
        f"explode(array_repeat(true, int(copies)) || array_repeat({whole_documents}, int({has_extra_row})))"
    )
    sampled = _allocate_documents(docs, config).withColumn("is_whole", is_whole)
    if whole_documents:
        return restore_input_columns(sampled, docs, [])
    spaced_words = F.regexp_extract_all(
        "text", F.lit(f"{WORD_PATTERN}{SPACE_PATTERN}*"), 0
    )
    excerpt = F.array_join(
        F.slice(
            spaced_words, F.expr("int(excerpt_start + 1)"), F.expr("int(excerpt_words)")
        ),
        "",
    )
    excerpted = sampled.withColumn(
        "text", F.when(F.col("is_whole"), F.col("text")).otherwise(excerpt)
    )
    return with_text(restore_input_columns(excerpted, docs, ["text"]), F.col("text"))


def apportion_sainte_lague(
    parties: DataFrame, group_cols: Sequence[str], party_col: str
) -> DataFrame:
    """Add ``seats``, apportioning each group's ``house`` seats among its parties by highest ``votes`` quotient.

    The quotients are ``votes / 1``, ``votes / 3``, ``votes / 5`` and so on; ties go to the party that sorts first.
    With n parties, each seat count is bounded below by the party's rounded share of ``house - n`` and above by its
    rounded share of ``house + n``. Only the few quotients between those bounds are ranked, regardless of house size.
    """
    keys = [*group_cols, party_col]
    totals = F.sum("votes").alias("all_votes"), F.count("*").alias("rivals")
    min_seats, max_seats = (
        f"floor(greatest(house {sign} rivals, 0) * (votes / all_votes) + 0.5)"
        for sign in "-+"
    )
    with_totals = with_group_aggregates(
        parties.where("votes > 0"), [*group_cols, "house"], keys, *totals
    )
    quotients = (
        with_totals.selectExpr(
            *keys, "votes", "house", f"{min_seats} AS sure", f"{max_seats} AS most"
        )
        .withColumn("seat", F.expr("explode(sequence(sure + 1, most + 1))"))
        .withColumn("inverse_quotient", F.expr("(2 * seat - 1) / votes"))
    )
    sum_exprs = {"rank": F.lit(1), "given": F.expr("if(seat = sure + 1, sure, 0)")}
    ranked = with_running_sums(
        quotients, group_cols, ["inverse_quotient", party_col], **sum_exprs
    )
    seat_counts = ranked.groupBy(*keys).agg(
        F.expr("max(sure) + count_if(rank <= house - given_total) AS seats")
    )
    return parties.join(seat_counts, keys, "left").fillna({"seats": 0})


def _allocate_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the documents with their input columns aliased and ``MIX_COLUMNS`` added."""
    aliased = alias_input_columns(
        docs,
        text=F.col("text"),
        # Wrap the source in a struct to get a null-safe join key that sorts nulls last.
        origin=F.struct(
            F.isnull("source").alias("missing"),
            F.coalesce("source", F.lit("")).alias("name"),
        ),
        size=F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
            "long"
        ),
        draw=random_bits(F.struct("doc_id", "text"), config.seed, "order"),
    ).withColumn("tie", tie_breaker(docs, "doc_id", "source", "text"))
    doc_sizes = checkpoint_and_cleanup(aliased.select("origin", "size", "draw"))
    source_quotas = checkpoint_and_cleanup(_compute_source_quotas(doc_sizes, config))
    shard_quotas = checkpoint_and_cleanup(
        _compute_shard_quotas(_assign_shards(doc_sizes, source_quotas), config)
    )
    sharded = (
        _assign_shards(aliased, source_quotas)
        .drop("blocks")
        .join(shard_quotas.hint("merge"), ["origin", "shard"])
    )
    shard_window = Window.partitionBy("origin", "shard").orderBy("draw", "size", "tie")
    end_offset = F.sum("size").over(
        shard_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        sharded.withColumn("start", end_offset - F.col("size"))
        .withColumn("skipped", F.expr("greatest(run_start - start, 0)"))
        .withColumn(
            "in_run",
            F.expr("greatest(least(run_start + run_words - start, size) - skipped, 0)"),
        )
        .withColumn("taken", F.expr("epochs * size + in_run"))
        .withColumn("copies", F.expr("taken div greatest(size, 1)"))
        .withColumn("excerpt_words", F.expr("taken - copies * size"))
        .withColumn("excerpt_start", F.expr("if(excerpt_words > 0, skipped, 0)"))
    )


def _compute_source_quotas(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the size, target and block count of each source."""
    source_sizes = checkpoint_and_cleanup(
        doc_sizes.groupBy("origin").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("members")
        )
    )
    # Water-filling: ordered by size / weight, each source either hits its cap or splits the remainder with later ones.
    weighted = _with_source_weights(source_sizes, config).withColumn(
        "supply", F.expr("coalesce(try_divide(source_size, weight), 0)")
    )
    usable_words = F.expr("if(weight > 0, source_size, 0)")
    sum_exprs = {
        "words": F.col("source_size"),
        "spent": usable_words,
        "mass": F.col("weight"),
    }
    cumulative = with_running_sums(
        weighted, [], ["supply", "origin"], **sum_exprs
    ).withColumn("corpus", F.lit(0))
    remaining_budget = f"{float(config.share)!r}D * words_total - {config.max_epochs} * (spent - source_size)"
    level = F.expr(
        f"max(if(weight > 0, ({remaining_budget}) / (mass_total - mass + weight), 0)) AS level"
    )
    budget = f"least({float(config.share)!r}D * words_total, {config.max_epochs} * spent_total)"
    targets = with_group_aggregates(
        cumulative, ["corpus"], ["origin"], level
    ).selectExpr(
        *source_sizes.columns,
        f"least(level * weight, {config.max_epochs} * source_size) AS votes",
        f"bigint(round({budget} / {config.block_words})) AS house",
    )
    apportioned = apportion_sainte_lague(checkpoint_and_cleanup(targets), [], "origin")
    shard_count = f"greatest(ceil(source_size / {config.shard_words}), 1) AS shards"
    return apportioned.selectExpr(
        *source_sizes.columns, "votes AS target", "seats AS blocks", shard_count
    )


def _with_source_weights(source_sizes: DataFrame, config: MixConfig) -> DataFrame:
    # Use decimals because floating-point sums depend on the order of addition.
    decimal_type = "decimal(28, 12)"
    if isinstance(config.weights, Mapping):
        weight_rows = [
            ((name is None, name or ""), float(weight))
            for name, weight in config.weights.items()
        ]
        weights = source_sizes.sparkSession.createDataFrame(
            weight_rows, source_sizes.select("origin").schema.add("weight", "double")
        )
        return source_sizes.join(weights, "origin", "left").withColumn(
            "weight", F.coalesce("weight", F.lit(0)).cast(decimal_type)
        )
    ranked = with_running_sums(source_sizes, [], ["origin"], turn=F.lit(1))
    weight_index = ((F.col("turn") - 1) % len(config.weights)).cast("int")
    return ranked.select(
        *source_sizes.columns,
        F.get(F.lit(list(map(float, config.weights))), weight_index)
        .cast(decimal_type)
        .alias("weight"),
    )


def _assign_shards(df: DataFrame, source_quotas: DataFrame) -> DataFrame:
    """Join each row to its source's quota and assign it a seeded ``shard`` within that source."""
    return broadcast_or_salted_join(df, source_quotas, "origin", "draw").withColumn(
        "shard", F.pmod("draw", "shards")
    )


def _compute_shard_quotas(sharded: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each shard's number of full ``epochs`` and the word range that fills the rest of its quota."""
    shard_sizes = sharded.groupBy(
        "origin", "shard", F.col("blocks").alias("house")
    ).agg(F.sum("size").alias("votes"))
    apportioned = apportion_sainte_lague(
        checkpoint_and_cleanup(shard_sizes), ["origin"], "shard"
    )
    quota = f"least(seats * {config.block_words}, {config.max_epochs} * votes)"
    size = "greatest(votes, 1)"
    quotas = apportioned.selectExpr(
        "*", f"{quota} div {size} AS epochs", f"{quota} % {size} AS run_words"
    )
    possible_starts = F.expr(f"(votes - run_words) div {config.block_words} + 1")
    first_block = F.pmod(
        random_bits(F.struct("origin", "shard"), config.seed, "block"), possible_starts
    )
    return quotas.select(
        "origin",
        "shard",
        "epochs",
        "run_words",
        (first_block * config.block_words).alias("run_start"),
    )
