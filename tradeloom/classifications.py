"""Product classifications used in trade reporting, and reserved codes."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

# Default year range of the published series.
SERIES_YEARS = range(1962, 2021)

# Partner code for rows that hold the total across all other partners.
WORLD = "wld"
# Fallback HS92 code and heading for records that cannot be converted.
CATCH_ALL = "999999"
CATCH_ALL_HEADING = "9999"

# Length of an HS92 code at each level of its hierarchy.
DETAIL_DIGITS = 6
HEADING_DIGITS = 4
CHAPTER_DIGITS = 2

# Maps each gross flow to the re-flow (goods in transit) that is subtracted from it.
REFLOWS = {"export": "re-export", "import": "re-import"}
FLOWS = (*REFLOWS, *REFLOWS.values())


@dataclass(frozen=True)
class Classification:
    """A source classification, with its detail level and conversion steps to HS92."""

    name: str
    detail_level: int
    first_year: int
    hops: tuple[tuple[str, str], ...] = ()


HS92 = Classification("hs92", 6, 1988)
SITC2 = Classification("sitc2", 5, 1976, (("sitc2", "hs92"),))
SITC1 = Classification("sitc1", 5, 1962, (("sitc1", "sitc2"), ("sitc2", "hs92")))

# Newest first. When sources report equal values, the first one listed takes precedence.
CLASSIFICATIONS = (HS92, SITC2, SITC1)
SOURCES = tuple(spec.name for spec in CLASSIFICATIONS)
CONVERTED_SOURCES = tuple(spec.name for spec in CLASSIFICATIONS if spec.hops)


def classification(source: str) -> Classification:
    """Look up a classification by name, raising ValueError if it is unknown."""
    if source not in SOURCES:
        raise ValueError(
            f"unknown source {source!r}; expected one of {', '.join(SOURCES)}"
        )
    return CLASSIFICATIONS[SOURCES.index(source)]


@dataclass(frozen=True)
class SourceRules:
    """Year ranges and null-matching behaviour for the sources.

    `spans` maps a source to its inclusive first and last year. A source without a span is used from
    the first year of its classification to the end of the series. With `match_nulls`, a null code
    matches the null join key of the conversion table.
    """

    spans: Mapping[str, tuple[int, int]] = field(default_factory=dict)
    match_nulls: bool = True

    def __post_init__(self):
        for source, (start, end) in self.spans.items():
            if start > end:
                raise ValueError(f"the years of {source} end before they begin")
            classification(source)

    def series_years(self) -> list[int]:
        """Return the sorted union of the default years and all configured spans."""
        year_ranges = (range(start, end + 1) for start, end in self.spans.values())
        return sorted(set(SERIES_YEARS).union(*year_ranges))

    def years_of(self, source: str, years: Collection[int]) -> list[int]:
        """Filter `years` to those covered by the source."""
        start, end = self.spans.get(source, (classification(source).first_year, None))
        return [
            year for year in years if start <= year and (end is None or year <= end)
        ]


DEFAULT_RULES = SourceRules()
# Use each classification only until the next one replaced it.
ERA_RULES = SourceRules(
    {"sitc1": (1962, 1975), "sitc2": (1976, 1987), "hs92": (1988, 2020)}
)
