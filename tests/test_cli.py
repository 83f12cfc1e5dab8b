import pytest

from tests.support import values
from wardline.cli import main


@pytest.fixture
def wardline(spark, capsys):
    """Return a function that runs a CLI command, asserts that it succeeds and returns its stdout."""

    def run(*arguments):
        assert main([str(argument) for argument in arguments]) == 0
        return capsys.readouterr().out

    return run


@pytest.mark.parametrize(
    "arguments",
    [["plan", "{}", "nothing"], ["patients", "{}"], ["ingest", "{}/gone", "{}"]],
)
def test_invalid_input_prints_error_and_exits_nonzero(
    spark, capsys, tmp_path, arguments
):
    assert main([argument.format(tmp_path) for argument in arguments]) == 1
    assert capsys.readouterr().err.startswith("wardline: ")
