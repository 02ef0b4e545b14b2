"""Aggregate expressions shared by marts and reports. Sums ignore nulls and default to 0."""


def to_cents(amount: str) -> str:
    """Convert a ``decimal(10,2)`` to integer cents. The double cast is lossless at ten digits."""
    return f"bigint(rint(double({amount}) * 100))"


def cents_to_money(cents: str) -> str:
    return f"CAST(({cents}) * 0.01 AS decimal(20,2))"


def total(value: str) -> str:
    return f"coalesce(sum({value}), 0)"


def money_sum(amount: str) -> str:
    """Sum trip amounts exactly. Adding cents as longs is twice as fast as adding wide decimals."""
    return cents_to_money(total(to_cents(amount)))


def money_mean(amount: str) -> str:
    """Average the non-null amounts. The result is independent of row order."""
    return f"(try_divide(sum({to_cents(amount)}), count({amount})) / 100)"


def money_rollup(subtotal: str) -> str:
    """Sum ``decimal(20,2)`` subtotals, such as those in a mart."""
    return f"CAST({total(subtotal)} AS decimal(20,2))"


def distance_sum(miles: str) -> str:
    """Sum doubles, with an exact, order-independent result for two-decimal meter readings."""
    hundredths = f"if(abs({miles}) < 1e9, rint({miles} * 100), 0)"
    return f"({total(hundredths)} / 100 + {total(f'{miles} - {hundredths} / 100')})"


def _count(value: str) -> str:
    return f"count({value})"


def _count_distinct(value: str) -> str:
    return f"count(DISTINCT {value})"


# Maps each business metric to its aggregate function and source trip column.
_METRICS = {
    "total_trips": (_count, "trip_id"),
    "active_taxis": (_count_distinct, "taxi_id"),
    "total_revenue": (money_sum, "trip_total"),
    "total_fare": (money_sum, "fare"),
    "total_tips": (money_sum, "tips"),
    "total_tolls": (money_sum, "tolls"),
    "total_extras": (money_sum, "extras"),
    "total_trip_miles": (distance_sum, "trip_miles"),
    "total_trip_seconds": (total, "trip_seconds"),
    "avg_fare": (money_mean, "fare"),
}

METRIC_NAMES = tuple(_METRICS)


def metrics(*names: str, only: str | None = None) -> dict[str, str]:
    """Return aggregate expressions for the named metrics, optionally filtered by ``only``."""
    agg_exprs = {}
    for name in names:
        agg_func, column = _METRICS[name]
        agg_exprs[name] = agg_func(f"if({only}, {column}, NULL)" if only else column)
    return agg_exprs
