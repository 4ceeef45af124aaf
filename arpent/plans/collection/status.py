"""Status values used in collection reports."""

from collections.abc import Iterable

OK = "ok"
FAILED = "erreur"
DRY_RUN = "dry-run"


def get_overall_status(statuses: Iterable[str]) -> str:
    """Return ``OK`` if every status is ``OK`` or ``DRY_RUN``, otherwise ``FAILED``."""
    return OK if set(statuses) <= {OK, DRY_RUN} else FAILED
