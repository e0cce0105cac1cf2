"""Registry of the read-only jobs available from the CLI."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import partial

from tillhouse.audits import (
    duplicates,
    history,
    keys,
    lineage,
    runs,
    staging,
    stock,
    tills,
)
from tillhouse.functions.dates import as_date
from tillhouse.models import clusters, forecast, segments
from tillhouse.reports import (
    baskets,
    budget,
    customers,
    estimates,
    inventory,
    kpis,
    mart,
    periods,
    prices,
    products,
    restatement,
    stores,
    views,
)
from tillhouse.reports.pack import Report, get_standard_reports

# Audits that return only violations, so any output row can block a load.
_QUALITY_GATES = (
    keys.check_unique_keys,
    keys.check_orphan_keys,
    history.audit_dimension_history,
    staging.audit_resent_lines,
    tills.audit_line_totals,
    stock.audit_stock_balance,
)
QUALITY_GATE_NAMES = tuple(audit.__name__ for audit in _QUALITY_GATES)

_UNDATED_ANALYSES = (
    *_QUALITY_GATES,
    periods.monthly_sales_brief,
    periods.weekday_share,
    periods.trading_calendar,
    products.top_products_by_name,
    products.top_products_per_region,
    products.product_abc,
    products.margin_at_product_cost,
    baskets.basket_pairs,
    stores.rolling_store_sales,
    stores.holiday_uplift,
    stores.same_store_sales,
    stores.store_productivity,
    stores.team_sales,
    restatement.restate_to_current,
    restatement.category_sales_restated,
    kpis.sales_kpis,
    kpis.customer_kpis,
    kpis.sales_hierarchy_totals,
    views.daily_sales_view,
    views.kpi_view,
    mart.sales_mart,
    inventory.inventory_kpis,
    inventory.reorder_list,
    inventory.idle_stock,
    inventory.stockout_spells,
    budget.monthly_budget_variance,
    budget.budget_attainment,
    budget.store_scorecard,
    budget.plan_overview,
    estimates.approx_ticket_percentiles,
    estimates.approx_best_sellers,
    keys.table_row_counts,
    duplicates.duplicate_customer_groups,
    staging.staging_backlog,
    staging.audit_key_fallbacks,
    lineage.sales_trail,
    lineage.reconcile_loaded_sales,
    tills.audit_till_delays,
    runs.load_health,
    stock.reconcile_sales_inventory,
)

_AS_OF_ANALYSES = (
    products.bcg_matrix_rolling,
    prices.price_change_impact,
    budget.operating_result,
    budget.product_plan_attainment,
    customers.customer_rfm,
    customers.cohort_retention,
    customers.segment_migration,
    clusters.cluster_customers,
    segments.predict_customer_segment,
)


def get_analyses(as_of: date | datetime) -> dict[str, Report]:
    """Return all reports, audits and models by name, with `as_of` bound where needed.

    The forecast is trained on the preceding three years.
    """
    yesterday = as_date(as_of) - timedelta(days=1)
    training_range = {
        "learn_from": yesterday - timedelta(weeks=156),
        "learn_to": yesterday,
    }
    return {
        **get_standard_reports(as_of),
        **{job.__name__: job for job in _UNDATED_ANALYSES},
        **{job.__name__: partial(job, as_of=as_of) for job in _AS_OF_ANALYSES},
        "forecast_store_sales": partial(
            forecast.forecast_store_sales, **training_range
        ),
    }
