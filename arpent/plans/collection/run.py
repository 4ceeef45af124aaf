"""Run the collection steps in order, writing a log per step and a report per run."""

import logging
import time
import traceback
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from arpent.errors import InvalidOptionError
from arpent.plans.collection import cards, census, sale_files
from arpent.plans.collection.status import DRY_RUN, FAILED, OK, get_overall_status
from arpent.sources.store import Store

RUN_REPORT = "collection_report.json"
_SITE_ORDER = ("site_d", "site_b", "site_c", "site_a", "site_e")

_log = logging.getLogger(__name__)

# A step returns the number of rows it collected and its status.
Step = Callable[[], tuple[int, str]]


class StepResult(NamedTuple):
    """Row count, status and duration of a collection step."""

    position: int
    nom: str
    lignes: int
    statut: str
    duree_secondes: float


def build_collection_steps(
    read_table: Callable[[str], DataFrame], store: Store
) -> dict[str, Step]:
    """Build the steps in execution order. Each loads its input lazily through ``read_table``."""

    def collect_shop_census() -> tuple[int, str]:
        documents = census.validate_documents(read_table("open_data_files"))
        published = census.publish_snapshot(documents, store)
        return (published.nombre_resultats, OK) if published else (0, FAILED)

    def collect_sales() -> tuple[int, str]:
        years = sale_files.EXPECTED_YEARS
        checks = sale_files.collect_sale_files(read_table("sale_records"), store, years)
        return sum(check.lignes for check in checks), get_overall_status(
            check.statut for check in checks
        )

    def collect_listings(site: str) -> tuple[int, str]:
        return (
            cards.write_cards(
                cards.extract_cards(read_table("listing_pages"), site), store, site
            ),
            OK,
        )

    site_steps = {site: partial(collect_listings, site) for site in _SITE_ORDER}
    return {"shop_census": collect_shop_census, "sales": collect_sales, **site_steps}


def _run_step(position: int, name: str, step: Step) -> tuple[StepResult, str]:
    """Run a step and return its result and log. Any exception marks the step as failed."""
    log = f"{datetime.now(UTC).isoformat()} {name}: started\n"
    start_time = time.monotonic()
    try:
        row_count, status = step()
    except Exception:
        _log.exception("Collection step %s failed", name)
        row_count, status = 0, FAILED
        log += traceback.format_exc()
    log += f"{datetime.now(UTC).isoformat()} {name}: {status}, {row_count} rows\n"
    return (
        StepResult(position, name, row_count, status, time.monotonic() - start_time),
        log,
    )


def run_steps(
    steps: Mapping[str, Step],
    store: Store,
    only: Sequence[str] = (),
    skip: Sequence[str] = (),
    dry_run: bool = False,
    continue_on_error: bool = False,
) -> list[StepResult]:
    """Run the selected steps, then write their logs and the run report, even if a step fails."""
    if unknown_steps := sorted({*only, *skip} - set(steps)):
        raise InvalidOptionError(
            f"Unknown steps: {', '.join(unknown_steps)}; choose from {', '.join(steps)}"
        )
    results, logs = [], {}
    for position, (name, step) in enumerate(steps.items(), start=1):
        if name in skip or (only and name not in only):
            continue
        result, logs[name] = _run_step(
            position, name, (lambda: (0, DRY_RUN)) if dry_run else step
        )
        results.append(result)
        if result.statut == FAILED and not continue_on_error:
            break
    report = {
        "genere_le": datetime.now(UTC),
        "statut_global": get_overall_status(result.statut for result in results),
        "etapes": [result._asdict() for result in results],
    }
    with store.transaction() as txn:
        for name, log in logs.items():
            txn.write_text(f"collection_{name}.log", log)
        txn.write_json(RUN_REPORT, report)
    return results
