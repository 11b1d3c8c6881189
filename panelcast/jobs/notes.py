"""Release metadata recorded for downstream jobs."""

from panelcast.schema import YearRange
from panelcast.sources.releases import DraftRelease, Release


def record_year_range(out: DraftRelease, years: YearRange) -> None:
    """Store the year range in the release metadata for ``get_year_range`` to read."""
    out.notes["years"] = [years.first, years.last]


def get_year_range(release: Release) -> YearRange:
    """Return the year range that a release's tables were built for."""
    if "years" not in release.notes:
        raise FileNotFoundError(
            f"no finished run has published tables with a year range in {release.folder}"
        )
    return YearRange(*release.notes["years"])
