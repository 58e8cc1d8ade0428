"""Prefetch a task's input batches while it writes its output."""

import queue
import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor


def read_ahead(batches: Iterator, patience: float = 0.2) -> Iterator:
    """Yield batches from a thread that prefetches one ahead, plus one more for every ``patience`` seconds it waits.

    Spark and its Python worker share one socket. If a task's output is about as large as its input, both directions
    fill up, and once the receive buffer overflows the kernel drops the ACKs that the writer is waiting for. Prefetching
    drains that buffer. Spark only sends more input when it has no output left to read, so the queue stays small.
    """
    batch_queue = queue.SimpleQueue()
    demand = threading.Semaphore(0)
    closed = threading.Event()

    def prefetch() -> None:
        try:
            for batch in batches:
                batch_queue.put(batch)
                demand.acquire(timeout=patience)
                if closed.is_set():
                    break
        finally:
            batch_queue.put(None)

    pool = ThreadPoolExecutor(1)
    future = pool.submit(prefetch)
    try:
        while (batch := batch_queue.get()) is not None:
            if batch_queue.empty():
                demand.release()
            yield batch
        future.result()
    finally:
        closed.set()
        pool.shutdown(wait=False)
