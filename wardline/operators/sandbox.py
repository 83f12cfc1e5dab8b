"""Calling code that may raise, hang or crash from inside a task, without losing the task."""

import multiprocessing
import os
import sys
import threading
from collections.abc import Callable, Sequence
from contextlib import suppress
from multiprocessing.connection import Connection
from typing import Any, NamedTuple, Self

from wardline.session import pickle_modules_by_value

ERROR, TIMEOUT = "error", "timeout"


class CallResult(NamedTuple):
    """What one call returned, or else its ``failure`` and what is known of the ``cause``."""

    result: Any = None
    failure: str | None = None
    cause: str | None = None


class Sandbox:
    """Runs a function in a child process of the task, since a thread that hangs could not be stopped.

    The child answers call by call and lives as long as it behaves, so the function may keep a model or a connection.
    After ``timeout`` seconds of silence, or if it dies, a new child goes on with the next call. No call is repeated.
    """

    def __init__(self, function: Callable[[Any], Any], timeout: float):
        self._function, self._timeout = function, timeout
        self._child: multiprocessing.Process | None = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._stop()

    def call_each(self, arguments: Sequence[Any]) -> list[CallResult]:
        """The outcome of calling the function with each argument, in order."""
        outcomes: list[CallResult] = []
        while len(outcomes) < len(arguments):
            if self._child is None or not self._child.is_alive():
                self._start()
            self._pipe.send(arguments[len(outcomes) :])
            while self._child and len(outcomes) < len(arguments):
                outcomes.append(self._receive())
        return outcomes

    def _receive(self) -> CallResult:
        lost = CallResult(
            failure=TIMEOUT, cause=f"no answer within {self._timeout:g} s"
        )
        try:
            if self._pipe.poll(self._timeout):
                return CallResult(*self._pipe.recv())
        except (EOFError, ConnectionError):
            lost = CallResult(failure=ERROR, cause="the process died")
        self._stop()
        return lost

    def _start(self) -> None:
        # A forked child inherits the function, whatever it holds.
        context = multiprocessing.get_context("fork")
        self._pipe, far_end = context.Pipe()
        self._child = context.Process(
            target=_run_worker_loop, args=(self._function, far_end), daemon=True
        )
        self._child.start()
        far_end.close()

    def _stop(self) -> None:
        if self._child:
            self._child.kill()
            self._child.join()
            self._pipe.close()
            self._child = None


def _run_worker_loop(function: Callable[[Any], Any], pipe: Connection) -> None:
    def end_with_the_task() -> None:
        multiprocessing.parent_process().join()
        os._exit(1)

    threading.Thread(target=end_with_the_task, daemon=True).start()
    with suppress(EOFError):
        while True:
            for argument in pipe.recv():
                try:
                    pipe.send((function(argument),))
                except Exception as error:
                    # Only the kind of error is kept, as its text could quote the patient's data.
                    pipe.send((None, ERROR, type(error).__name__))


pickle_modules_by_value(sys.modules[__name__])
