"""Rehearsing the worst moment for a crash: a batch is written, but not yet recorded as done."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from stowline.sources.replay import TimedReplay
from stowline.streaming.runner import (
    CATCH_UP_TRIGGER,
    ZERO_INTERVAL_TRIGGER,
    Pace,
    Run,
    await_queries,
)

# A job's start function with everything but its last two arguments filled in.
QueryStarter = Callable[[Run, Pace], StreamingQuery]


class PlannedCrash(Exception):
    """Raised inside a job to stop it for a drill."""


def crash_after_batch(
    number: int, start: QueryStarter, run: Run, pace: Pace = CATCH_UP_TRIGGER
) -> bool:
    """Run a job until it has written batch `number`, and fail it there. Returns whether it got that far."""

    def crash(written: int) -> None:
        if written == number:
            raise PlannedCrash(f"Stopped after writing batch {number}")
        if run.after_batch:
            run.after_batch(written)

    try:
        await_queries(start(replace(run, after_batch=crash), pace))
    except StreamingQueryException as error:
        if PlannedCrash.__name__ not in str(error):
            raise
        return True
    return False


def catch_up_with_restart(start: QueryStarter, run: Run) -> None:
    """Crash a job in its second batch, then start it again and let it catch up."""
    crash_after_batch(1, start, run)
    await_queries(start(run, CATCH_UP_TRIGGER))


def replay_with_restart(replay: TimedReplay, start: QueryStarter, run: Run) -> None:
    """Play three periods to a job, which finishes the first, crashes in the second and is down when the third comes."""
    replay.deliver_next()
    crash_after_batch(
        1,
        start,
        replace(run, after_batch=lambda _: replay.deliver_next()),
        ZERO_INTERVAL_TRIGGER,
    )
    replay.deliver_next()
    await_queries(start(run, CATCH_UP_TRIGGER))
