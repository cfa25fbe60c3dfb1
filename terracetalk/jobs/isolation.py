"""Batch reports to share computation while isolating individual failures."""

import logging
from collections.abc import Callable, Mapping, Sequence

from terracetalk.leagues import League
from terracetalk.plans.reports import ReportSpec

log = logging.getLogger(__name__)


def run_with_failure_isolation(
    specs: Sequence[ReportSpec],
    run_batch: Callable[[Sequence[ReportSpec]], None],
    league_errors: Mapping[League, Exception] | None = None,
) -> dict[ReportSpec, Exception]:
    """Run all reports as one batch, retry them individually if it fails, and return the failures.

    Reports for a league in ``league_errors`` fail with that league's error without being run.
    """
    if league_errors:
        skipped = {
            spec: league_errors[spec.league]
            for spec in specs
            if spec.league in league_errors
        }
        return skipped | run_with_failure_isolation(
            [spec for spec in specs if spec not in skipped], run_batch
        )
    if not specs:
        return {}
    try:
        run_batch(specs)
    except Exception as error:
        if len(specs) == 1:
            return {specs[0]: error}
        log.warning(
            "%d reports failed together and are tried one by one: %s", len(specs), error
        )
    else:
        return {}
    failures = {}
    for spec in specs:
        failures |= run_with_failure_isolation([spec], run_batch)
    return failures
