"""Decode a flat extract against its code lists without shuffling the extract's rows.

Markets and destinations are the extract's most skewed keys, and their code lists grow with the
data. Rows are therefore aggregated into series by code before the labels are joined, which cuts
the row count to a thirteenth. The few rows needed individually are selected with small lookups,
whose size is checked to choose the join strategy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.operators import decoding, validation
from sojourn.operators.code_lists import DESTINATION, MARKET, labels_of
from sojourn.operators.keyed import all_not_null, join_lookup, with_join_hint
from sojourn.operators.series import combine_partial_series
from sojourn.schemas import CODED_SERIES_KEY, EXTRACT_KEY


@dataclass(frozen=True)
class Observations:
    """A raw, string-typed `extract` and the current destination and market `codes`."""

    extract: DataFrame
    codes: DataFrame

    def series(self) -> DataFrame:
        """Return the observed series keyed by label, merging codes that share a label."""
        valid_rows = decoding.parse_values(self._keyed()).filter(F.isnotnull("value"))
        coded_series = validation.observed_series(valid_rows, CODED_SERIES_KEY)
        return combine_partial_series(
            decoding.filter_known_codes(
                decoding.decode_labels(coded_series, self.codes)
            )
        )

    def copies(self, series: DataFrame) -> DataFrame:
        """Return every source row of the duplicated periods in `series`, with its own value."""
        duplicates = validation.get_duplicate_rows(series)
        for kind in (DESTINATION, MARKET):
            duplicates = duplicates.join(labels_of(self.codes, kind), kind)
        rows = decoding.parse_values(
            join_lookup(self._keyed(), with_join_hint(duplicates), EXTRACT_KEY, "inner")
        )
        return rows.filter(F.isnotnull("value")).drop("destination_code", "market_code")

    def rows(self, series: DataFrame) -> DataFrame:
        """Return all rows of the observed `series`, including duplicates and any extra columns."""
        return validation.get_non_duplicate_rows(series).unionByName(
            self.copies(series)
        )

    def unlisted_codes(self) -> DataFrame:
        """Return each `kind` and `code` in the extract that is missing from the code lists."""
        kinds = (DESTINATION, MARKET)
        used_codes = self.extract.select(
            *[F.col(f"{kind}_code").alias(kind) for kind in kinds]
        )
        used_codes = used_codes.unpivot([], list(kinds), "kind", "code").distinct()
        labelled = used_codes.join(self.codes, ["kind", "code"], "left")
        return labelled.filter(F.isnull("label")).select("kind", "code")

    def rejected(self, unknown_codes: DataFrame) -> DataFrame:
        """Return invalid rows with their `reason`, given the staged result of `unlisted_codes`."""
        rows = self.extract
        unknown_codes = with_join_hint(unknown_codes)
        for kind in (DESTINATION, MARKET):
            code_column = f"{kind}_code"
            lookup = unknown_codes.filter(F.col("kind") == kind).toDF(
                "unlisted", code_column
            )
            known_code = F.when(F.isnull("unlisted"), F.col(code_column))
            rows = (
                join_lookup(rows, lookup, [code_column])
                .withColumn(kind, known_code)
                .drop("unlisted")
            )
        return decoding.get_rejected_rows(rows)

    def _keyed(self) -> DataFrame:
        return decoding.cast_period_columns(self.extract).filter(
            all_not_null(EXTRACT_KEY)
        )
