"""A FIFO ticket lock for a folder's writers, which may run on different machines.

Each writer creates a numbered ticket file and waits until no lower ticket is active, so a busy writer cannot
starve the others. A ticket whose lease has expired is treated as abandoned and skipped. The lock only provides
fairness: nothing relies on it for correctness, so clock skew can at worst make a writer retry a step.
"""

import threading
import time
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager, suppress

from wardline.sources.files import Folder

# How long a ticket stays active after its last heartbeat.
LEASE_SECONDS = 30.0

_QUEUE_FOLDER = "_queue"
_SHORTEST_PAUSE, _LONGEST_PAUSE = 0.01, 0.5


@contextmanager
def turn(folder: Folder) -> Iterator[None]:
    """Wait for all earlier writers, then hold the lock until the context exits."""
    with ExitStack() as lock_stack:
        ticket = _acquire_ticket(folder, lock_stack)
        lock_stack.enter_context(_lease_heartbeat(folder, f"{_QUEUE_FOLDER}/{ticket}"))
        backoff = _SHORTEST_PAUSE
        while any(
            other < ticket and time.time() - mtime < LEASE_SECONDS
            for other, mtime in _list_tickets(folder).items()
        ):
            time.sleep(backoff)
            backoff = min(1.5 * backoff, _LONGEST_PAUSE)
        yield


def _list_tickets(folder: Folder) -> dict[int, float]:
    return {
        int(name): mtime
        for name, mtime in folder.modified(f"{_QUEUE_FOLDER}/[0-9]*").items()
    }


def _acquire_ticket(folder: Folder, lock_stack: ExitStack) -> int:
    while True:
        ticket = max(_list_tickets(folder), default=0) + 1
        with suppress(FileExistsError), ExitStack() as attempt_stack:
            attempt_stack.enter_context(folder.marker(f"{_QUEUE_FOLDER}/{ticket}"))
            # Retry if a higher ticket exists: its writer may have acquired the lock without seeing this one.
            if max(_list_tickets(folder)) == ticket:
                lock_stack.push(attempt_stack.pop_all())
                return ticket


@contextmanager
def _lease_heartbeat(folder: Folder, name: str) -> Iterator[None]:
    def renew_lease() -> None:
        while not stop_event.wait(LEASE_SECONDS / 3):
            folder.touch(name)

    stop_event = threading.Event()
    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
