"""Jobs that repair stored data left stale by value-only merges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sojourn.functions.months import is_complete, mask_of
from sojourn.operators import code_lists, geography
from sojourn.operators.keyed import (
    all_not_null,
    join_lookup,
    join_sparse_lookup,
    choose_join_strategy,
    get_latest_per_key,
)
from sojourn.operators.labels import get_premier_cities, with_seasons, with_tiers
from sojourn.operators.series import aggregate_series
from sojourn.plans.facts import geocode_cache_misses, save_geo_cache
from sojourn.plans.run import Run
from sojourn.rules import MONTHS
from sojourn.schemas import FACT_KEY, FACTS, POPULATION_KEY, SERIES_KEY


def relabel_facts(run: Run) -> DataFrame:
    """Recompute season and tier for every stored fact and return the changed rows.

    The lookups cover only incomplete years and the upper tier, to avoid shuffling the other rows.
    """
    table = run.warehouse.facts
    stored = run.snapshot(table, traced=True)
    totals = run.keep(
        "series", aggregate_series(stored).select(*SERIES_KEY, "months", "total")
    )
    premier_cities = run.keep(
        "premier_cities", get_premier_cities(totals, run.settings.tiers)
    )
    incomplete = totals.filter(~is_complete(F.col("months"))).select(
        *SERIES_KEY, "months"
    )
    previous = stored.withColumnsRenamed(
        {"season": "old_season", "city_category": "old_city_category"}
    )
    joined = join_sparse_lookup(
        previous, incomplete, SERIES_KEY, "left", choose_join_strategy(incomplete)
    )
    has_series_key = all_not_null(SERIES_KEY)
    tiered = with_tiers(joined, run.settings.tiers, premier_cities).withColumns(
        {
            "months": F.when(
                has_series_key, F.coalesce("months", F.lit(mask_of(MONTHS)))
            ),
            "city_category": F.when(has_series_key, F.col("city_category")),
        }
    )
    relabelled = with_seasons(tiered)

    is_unchanged = F.col("season").eqNullSafe(F.col("old_season")) & F.col(
        "city_category"
    ).eqNullSafe(F.col("old_city_category"))
    label_columns = ("old_season", "season", "old_city_category", "city_category")
    changes_future = run.report(
        "relabelled_facts",
        relabelled.filter(~is_unchanged).select(*FACT_KEY, "value", *label_columns),
    )
    run.once("write_facts", lambda: table.replace(relabelled))
    return changes_future.result()


def backfill_geography(run: Run) -> DataFrame:
    """Backfill the geography columns of facts stored without a country, and return those facts."""
    table = run.warehouse.facts
    stored = run.snapshot(table, traced=True)
    missing_country = stored.filter(F.col("country").isNull())
    lookups = geocode_cache_misses(run, missing_country)
    places = geography.coalesce_places(run.snapshot(run.warehouse.geo_cache), lookups)
    backfilled = run.report(
        "backfilled_facts", geography.backfill_geo_columns(missing_country, places)
    ).result()

    all_facts = stored.filter(F.col("country").isNotNull()).union(backfilled)
    run.once("write_facts", lambda: table.replace(all_facts))
    save_geo_cache(run, lookups)
    return backfilled.select(*FACTS.names)


def complete_geo_cache(run: Run) -> None:
    """Geocode every stored destination missing from the cache, e.g. to recover a lost cache."""
    save_geo_cache(run, geocode_cache_misses(run, run.warehouse.facts.read()))


def compact_facts(run: Run) -> None:
    """Compact the fact table into one folder so it no longer references earlier folders."""
    run.warehouse.facts.replace(run.warehouse.facts.read(traced=True))


def compact_population(run: Run) -> None:
    """Compact the population table into one folder."""
    run.warehouse.population.replace(run.warehouse.population.read(traced=True))


def rename_destinations(run: Run) -> DataFrame:
    """Migrate historical rows from outdated labels to current ones without dropping any rows.

    Returns each outdated label with its replacement, if known, and its row counts. Key collisions
    caused by the rename are reported.
    """
    pages = run.inputs.read("code_lists")
    entries = run.keep(
        "entries",
        code_lists.listed_entries(pages, run.settings, code_lists.DESTINATION),
    )
    facts = run.snapshot(run.warehouse.facts, traced=True)
    population = run.snapshot(run.warehouse.population, traced=True)
    outdated = run.report(
        "outdated_labels", find_outdated_labels(facts, population, entries)
    ).result()
    renames = outdated.filter(F.col("new_label").isNotNull()).select(
        F.col("old_label").alias("destination"), "new_label"
    )
    run.report("colliding_fact_keys", find_key_collisions(facts, renames, FACT_KEY))
    run.report(
        "colliding_population_keys",
        find_key_collisions(population, renames, POPULATION_KEY),
    )
    run.once(
        "write_facts",
        lambda: run.warehouse.facts.replace(apply_label_renames(facts, renames)),
    )
    run.once(
        "write_population",
        lambda: run.warehouse.population.replace(
            apply_label_renames(population, renames)
        ),
    )
    return outdated


def find_outdated_labels(
    facts: DataFrame, population: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return the stored labels no longer used by any city, with the latest code for each."""
    codes = code_lists.current_codes(entries).select(
        "code", F.col("label").alias("new_label")
    )
    latest_code_per_label = join_lookup(
        get_latest_per_key(entries, ["label"], "position", "code"), codes, ["code"]
    )
    stored = facts.select("destination", F.lit(True).alias("is_fact")).union(
        population.select("destination", F.lit(False))
    )
    return (
        stored.filter(F.col("destination").isNotNull())
        .groupBy(F.col("destination").alias("label"))
        .agg(
            F.count_if("is_fact").alias("fact_rows"),
            F.count_if(~F.col("is_fact")).alias("population_rows"),
        )
        .join(
            codes.select(F.col("new_label").alias("label")).distinct(),
            "label",
            "left_anti",
        )
        .join(latest_code_per_label, "label", "left")
        .selectExpr(
            "label AS old_label", "code", "new_label", "fact_rows", "population_rows"
        )
    )


def apply_label_renames(df: DataFrame, renames: DataFrame) -> DataFrame:
    """Replace `destination` with its `new_label`, if any, keeping the original as `old_label`."""
    return join_lookup(df, renames, ["destination"]).withColumns(
        {
            "old_label": F.col("destination"),
            "destination": F.coalesce("new_label", "destination"),
        }
    )


def find_key_collisions(
    df: DataFrame, renames: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the keys on which rows with different labels would collide after renaming."""
    targets = renames.select(
        F.col("new_label").alias("destination"), "new_label"
    ).distinct()
    affected_rows = join_lookup(df, renames.union(targets), ["destination"], "inner")
    other_key_columns = [name for name in key_columns if name != "destination"]
    return (
        affected_rows.groupBy(
            F.col("new_label").alias("destination"), *other_key_columns
        )
        .agg(
            F.count_distinct("destination").alias("labels"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("labels") > 1)
    )
