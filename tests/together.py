"""Run the cases of a parametrized test side by side, since one small job leaves most cores idle."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor


def start_concurrent_cases(
    request, test: str, check: Callable[[str], None]
) -> Iterator[dict[str, Future]]:
    """Serve as a fixture's body: start `check` for each selected `name` of a test."""
    chosen = [
        i.callspec.params["name"]
        for i in request.session.items
        if i.originalname == test
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {name: pool.submit(check, name) for name in chosen}
    pool.shutdown(cancel_futures=True)
