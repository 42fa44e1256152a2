"""Dashboard datasets: filter options, sorted tables and dense chart series."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from riverstage.functions.columns import explode_literals, case_when, null_to_empty
from riverstage.functions.numbers import null_to_zero
from riverstage.operators.dedup import last_per_key
from riverstage.operators.joins import join_lookup
from riverstage.operators.ranking import with_row_number
from riverstage.reports.levels import (
    summarise_monthly_discharge,
    summarise_monthly_levels,
)
from riverstage.reports.rollups import select_series
from riverstage.reports.thresholds import threshold_days
from riverstage.scratch import materialize

NO_FILTER = ""

SORTABLE_TEXT_COLUMNS = ("name", "river")
SORTABLE_NUMERIC_COLUMNS = ("avg_cm", "max_cm", "threshold_cm")


def filter_results(
    df: DataFrame, river: str = NO_FILTER, name: str = NO_FILTER
) -> DataFrame:
    """Filter rows by river, station name, or both. An empty filter matches all rows."""
    for column, value in (("river", river), ("name", name)):
        if value:
            df = df.filter(col(column) == value)
    return df


def filter_options(facts: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the river filter options and their station names, both numbered alphabetically."""
    measured_stations = select_series(facts).select("station_id").distinct()
    options = (
        stations.dropna(subset=["name"])
        .join(measured_stations, "station_id", "left_semi")
        .select(_explode_river_filters().alias("river_filter"), "name")
        .distinct()
    )
    names = with_row_number(options, "name_no", ["name"], group=["river_filter"])
    rivers = with_row_number(
        names.select("river_filter").distinct(), "place", ["river_filter"]
    )
    # The all-rivers option (NO_FILTER) sorts first, so its river_no is 0.
    return join_lookup(names, rivers, ["river_filter"], spread_by=["name"]).select(
        "river_filter", "name", (col("place") - 1).alias("river_no"), "name_no"
    )


def sort_station_table(summary: DataFrame) -> DataFrame:
    """Rank a station summary by each sortable column, in ascending and descending order.

    To match the browser, null numbers sort as 0 and null text as an empty string. Ties are broken
    by station code.
    """

    def sort_value(columns: tuple[str, ...]) -> Column:
        return case_when((col("sort_column") == name, col(name)) for name in columns)

    is_ascending = col("direction") == "asc"
    sort_keys = [
        null_to_empty(sort_value(SORTABLE_TEXT_COLUMNS)),
        null_to_zero(sort_value(SORTABLE_NUMERIC_COLUMNS)),
    ]
    order_by = [
        *[when(is_ascending, key).asc() for key in sort_keys],
        *[when(~is_ascending, key).desc() for key in sort_keys],
        "code",
    ]
    exploded = summary.select(
        explode_literals(SORTABLE_TEXT_COLUMNS + SORTABLE_NUMERIC_COLUMNS).alias(
            "sort_column"
        ),
        explode_literals(["asc", "desc"]).alias("direction"),
        "*",
    )
    return with_row_number(
        exploded, "sort_rank", order_by, group=["sort_column", "direction"]
    ).select(
        "sort_column",
        "direction",
        "code",
        "sort_rank",
        *SORTABLE_TEXT_COLUMNS,
        *SORTABLE_NUMERIC_COLUMNS
    )


def level_series(
    facts: DataFrame, stations: DataFrame, river: str = NO_FILTER, name: str = NO_FILTER
) -> DataFrame:
    """Return the mean level per station name for every month present in the filtered data."""
    monthly = summarise_monthly_levels(facts, filter_results(stations, river, name))
    return _fill_grid_per_filter(monthly, river, "month", "avg_cm")


def threshold_series(
    daily_levels: DataFrame,
    stations: DataFrame,
    river: str = NO_FILTER,
    name: str = NO_FILTER,
) -> DataFrame:
    """Count days above the warning level per station name and year, filling gaps with 0."""
    yearly = threshold_days(daily_levels, filter_results(stations, river, name))
    return _fill_grid_per_filter(yearly, river, "year", "days_above").fillna(
        {"days_above": 0}
    )


def discharge_series(
    facts: DataFrame, stations: DataFrame, river: str = NO_FILTER, name: str = NO_FILTER
) -> DataFrame:
    """Return the mean discharge per station name and month, on an axis unaffected by filters."""
    monthly = materialize(
        summarise_monthly_discharge(facts, stations).dropna(subset=["name"])
    )
    series = _build_chart_series(
        filter_results(monthly, river, name), river, "month", "avg_m3s"
    )
    axis = monthly.agg(collect_set("month")).scalar()
    return _fill_grid(series.withColumn("axis", axis), "month", "avg_m3s")


def _explode_river_filters(river: str = NO_FILTER) -> Column:
    """Emit a row per matching filter: ``river`` if set, else ``NO_FILTER`` and the row's river."""
    if river:
        return lit(river)
    return explode(array_distinct(array(lit(NO_FILTER), null_to_empty("river"))))


def _fill_grid_per_filter(
    df: DataFrame, river: str, period_col: str, value_col: str
) -> DataFrame:
    df = materialize(df.dropna(subset=["name"]))
    axes = (
        df.withColumn("river_filter", _explode_river_filters(river))
        .groupBy("river_filter")
        .agg(collect_set(period_col).alias("axis"))
    )
    series = join_lookup(
        _build_chart_series(df, river, period_col, value_col),
        axes,
        ["river_filter"],
        ["name"],
    )
    return _fill_grid(series, period_col, value_col)


def _build_chart_series(
    df: DataFrame, river: str, period_col: str, value_col: str
) -> DataFrame:
    """Return one row per river filter and station name, with a period-to-value ``points`` map.

    The map size is bounded by the number of calendar periods. Stations with the same name are
    merged into one series; where their periods overlap, the highest code takes precedence.
    """
    exploded = df.select(
        _explode_river_filters(river).alias("river_filter"),
        "name",
        period_col,
        "code",
        value_col,
    )
    return (
        last_per_key(exploded, ["river_filter", "name", period_col], ["code"])
        .groupBy("river_filter", "name")
        .agg(
            map_from_entries(collect_list(struct(period_col, value_col))).alias(
                "points"
            )
        )
    )


def _fill_grid(series: DataFrame, period_col: str, value_col: str) -> DataFrame:
    return series.withColumn(period_col, explode("axis")).select(
        "river_filter",
        "name",
        period_col,
        try_element_at("points", period_col).alias(value_col),
    )
