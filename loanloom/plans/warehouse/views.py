"""The four views that the model and the dashboards read."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from loanloom.functions import risk
from loanloom.functions.sql_text import literal
from loanloom.plans.features.repayment import FEATURE_AGGREGATES
from loanloom.plans.features.stored import current_features
from loanloom.schemas import CLIENTS, LOANS, PAY_FEATURES, PAYMENTS, SCORES, TableSpec
from loanloom.sources.warehouse import Tables, Warehouse


@dataclass(frozen=True)
class View:
    """A SQL query whose ``{placeholders}`` refer to the tables and views in ``inputs``.

    ``stored`` returns the same rows more cheaply from materialized data, or None if unavailable.
    """

    name: str
    sql: str
    inputs: Mapping[str, TableSpec | View]
    stored: Callable[[Warehouse], DataFrame | None] | None = None

    def over(self, source: Tables, **overrides: DataFrame) -> DataFrame:
        """Query the view without adding it to the catalog; ``overrides`` replace tables by name."""
        has_override = any(
            relation.name in overrides for relation in self.inputs.values()
        )
        if self.stored and isinstance(source, Warehouse) and not has_override:
            if (materialized_df := self.stored(source)) is not None:
                return materialized_df

        def resolve_input(relation: TableSpec | View) -> DataFrame:
            if isinstance(relation, View):
                return relation.over(source, **overrides)
            return (
                overrides[relation.name]
                if relation.name in overrides
                else source.read(relation)
            )

        input_dfs = {
            alias: resolve_input(relation) for alias, relation in self.inputs.items()
        }
        return source.spark.sql(self.sql, **input_dfs)

    def create(self, warehouse: Warehouse) -> str:
        """Create or replace the view and its upstream views, and return its catalog name.

        It references tables by name, so later loads and new scores appear without rebuilding it.
        """
        catalog_names = {
            alias: (
                relation.create(warehouse)
                if isinstance(relation, View)
                else warehouse.table(relation).name
            )
            for alias, relation in self.inputs.items()
        }
        return warehouse.define_view(self.name, self.sql.format(**catalog_names))

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Create or replace the view and return its rows."""
        return warehouse.spark.table(self.create(warehouse))


_PAY_FEATURES_SQL = ", ".join(PAY_FEATURES)

LOAN_PAY_FEATURES = View(
    "v_loan_pay_features",
    "SELECT loan_id, "
    + ", ".join(f"{sql} AS {name}" for name, sql in FEATURE_AGGREGATES.items())
    + " FROM {payments} GROUP BY loan_id",
    {"payments": PAYMENTS},
    stored=current_features,
)

# Join features first, as they are already partitioned by loan. The client join then has plain
# shuffles on both sides, which lets AQE split the skewed partition of a client with many loans.
MODEL_DATASET = View(
    "v_model_dataset",
    f"""SELECT loan_id, client_id, gender, income, education, family_status, region_rating,
               product_type, principal, annuity, goods_price, {_PAY_FEATURES_SQL},
               status_default AS default_flag
        FROM {{loans}}
        LEFT JOIN {{features}} USING (loan_id)
        LEFT JOIN {{clients}} USING (client_id)""",
    {"loans": LOANS, "features": LOAN_PAY_FEATURES, "clients": CLIENTS},
)

# Defined in full rather than on top of the modelling view, so that scores are joined while the
# rows are still partitioned by loan.
PD_SCORES = View(
    "v_pd_scores",
    f"""SELECT loan_id, client_id, gender, income, education, family_status, region_rating,
               product_type, principal AS amt_credit, annuity AS amt_annuity,
               goods_price AS amt_goods_price, {_PAY_FEATURES_SQL}, pd_score,
               status_default AS default_flag
        FROM {{loans}}
        LEFT JOIN {{features}} USING (loan_id)
        LEFT JOIN {{scores}} USING (loan_id)
        LEFT JOIN {{clients}} USING (client_id)""",
    {**MODEL_DATASET.inputs, "scores": SCORES},
)


def scored_dataset(source: Tables) -> DataFrame:
    """Return the score view with the modelling view's column names and ``pd_score`` last."""
    column_mapping = {
        "amt_credit": "principal",
        "amt_annuity": "annuity",
        "amt_goods_price": "goods_price",
    }
    scored_df = PD_SCORES.over(source).withColumnsRenamed(column_mapping)
    return scored_df.select(*scored_df.drop("pd_score").columns, "pd_score")


def expected_loss(lgd: float = risk.LOSS_GIVEN_DEFAULT) -> View:
    """Build the expected-loss view (PD x LGD x EAD), using a PD of 0 for unscored loans.

    It selects directly from the loan table, so reading it scans neither payments nor clients.
    """
    pd_sql = "coalesce(pd_score, 0D)"
    return View(
        "v_expected_loss",
        f"""SELECT loan_id, client_id, {pd_sql} AS pd, principal AS ead,
                   {literal(float(lgd))} AS lgd,
                   {risk.expected_loss(pd_sql, "principal", lgd)} AS el
            FROM {{loans}} LEFT JOIN {{scores}} USING (loan_id)""",
        {"loans": LOANS, "scores": SCORES},
    )
