"""Domain constants and run configuration."""

from __future__ import annotations

from dataclasses import dataclass

# The month column mixes three grains: reported months, the source-reported annual value, and the
# computed sum of twelve months.
MONTHS = range(1, 13)
ANNUAL_MONTH = 13
FULL_YEAR_MONTH = 99

# Months in each season. Winter includes December of the same calendar year.
SEASONS = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Fall": (9, 10, 11),
}
FULL_YEAR = "Full year"

# Market label that the source uses for the total across all guests.
TOTAL_MARKET = "Total foreign and domestic"

# A definition starts with its indicator, and ends in S if it also covers the city's surroundings.
BED_NIGHTS = "N"
ARRIVALS = "A"
SURROUNDINGS_SUFFIX = "S"

# Request selectors supported by the statistics service.
OBSERVATIONS = "N:A"
CITY_POPULATION = "POP"
AREA_POPULATION = "POPS"
POPULATION_SCOPES = (CITY_POPULATION, AREA_POPULATION)

# Definition labels used in the population table, keyed by indicator.
POPULATION_DEFINITIONS = {
    BED_NIGHTS: "Bed nights - preferred definition",
    ARRIVALS: "Arrivals - preferred definition",
}

# Authentication error messages returned by the service.
TOKEN_ERRORS = ("Token invalid", "Token missing")

# Countries and regions that the service lists as cities, plus one spurious market code.
EXCLUDED_DESTINATIONS = tuple("""
    AD AT BE BG HR CY CZ DK EE FI FR GE DE GR HU IS IE IT LV LT LU MT ME NL NO PL PT RO
    RU SM RS SK SI ES SE CH TR UA UK BU KA FO BEFLBRU NI SA ST TI OB VO WI NG JER
    """.split())
EXCLUDED_MARKETS = ("NG",)

# Values of this magnitude are source errors. Below it, doubles represent integers exactly.
MAX_MEASURE_VALUE = 1e15


@dataclass(frozen=True)
class TierRule:
    """A city is in the upper tier when its yearly total in `market` is at least `threshold`."""

    threshold: int = 2_000_000
    market: str = TOTAL_MARKET
    upper: str = "Premier League City"
    lower: str = "Second Division City"


@dataclass(frozen=True)
class YearRange:
    """An inclusive range of calendar years."""

    first: int
    last: int

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(f"the years {self.first} to {self.last} are an empty span")


@dataclass(frozen=True)
class Settings:
    """Configuration that, together with the input tables, determines the result of a run.

    A merge updates only the `revised_columns` of an existing fact. Other columns are insert-only.
    """

    as_of_year: int
    first_year: int = 2017
    fact_window: int = 3
    population_window: int = 2
    tiers: TierRule = TierRule()
    revised_columns: tuple[str, ...] = ("value",)
    excluded_destinations: tuple[str, ...] = EXCLUDED_DESTINATIONS
    excluded_markets: tuple[str, ...] = EXCLUDED_MARKETS

    @property
    def last_whole_year(self) -> int:
        """The most recent complete calendar year."""
        return self.as_of_year - 1

    @property
    def all_years(self) -> YearRange:
        """The years loaded by a full rebuild."""
        return YearRange(self.first_year, self.as_of_year)

    @property
    def fact_years(self) -> YearRange:
        """The refresh window for facts: the recent years that the source may still revise."""
        return YearRange(self.as_of_year - self.fact_window + 1, self.as_of_year)

    @property
    def population_years(self) -> YearRange:
        """The refresh window for population data."""
        return YearRange(self.as_of_year - self.population_window + 1, self.as_of_year)


# Named queries default to a fixed as-of year so that their results are reproducible.
DEFAULTS = Settings(as_of_year=2025)
