"""Spec-driven views: rename and optionally filter a table by a spec row.

A spec names a source table, pipe-separated source expressions, the same
number of pipe-separated display names (double quotes and surrounding
spaces are removed) and an optional filter.  Expressions and filters are
trusted Spark SQL; a spec is valid when its lists have the same length and
every expression and the filter analyse against the source.  Analysis is
done by Spark itself, so nothing here parses SQL.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.tables import TableStore

VIEWS = ("gold", "views")


@dataclass(frozen=True)
class ViewSpec:
    target_view_name: str
    source_schema: str
    source_table: str
    source_columns: str
    target_columns: str
    filter_condition: str | None

    @property
    def sources(self) -> list[str]:
        return [p.strip() for p in (self.source_columns or "").split("|")]

    @property
    def display_names(self) -> list[str]:
        return [p.replace('"', "").strip() for p in (self.target_columns or "").split("|")]

    @property
    def view_name(self) -> str:
        return self.target_view_name.replace(" ", "_")

    @property
    def predicate(self) -> str | None:
        f = self.filter_condition
        return f if f is not None and f.strip() else None


def specs_from(df: DataFrame) -> list[ViewSpec]:
    """Spec rows of a (small, configuration) table as objects on the driver."""
    fields = list(ViewSpec.__dataclass_fields__)
    return [ViewSpec(**{f: r[f] for f in fields}) for r in df.select(*fields).collect()]


def apply_spec(spec: ViewSpec, source: DataFrame) -> DataFrame:
    """``source`` filtered by the spec and projected to its display names.

    Raises ``ValueError`` for mismatched lists and Spark's analysis error for
    an unknown column or a bad expression or filter; reading the schema
    forces that analysis before any view is registered.
    """
    sources, names = spec.sources, spec.display_names
    if len(sources) != len(names):
        raise ValueError(f"{len(sources)} source columns but {len(names)} display names")
    rows = source
    if spec.predicate is not None:
        rows = rows.where(F.expr(spec.predicate))
    out = rows.select(*[F.expr(s).alias(n) for s, n in zip(sources, names)])
    _ = out.schema
    return out


def is_valid(spec: ViewSpec, tables: dict[str, DataFrame]) -> bool:
    """Whether ``spec`` gives a view over ``tables``, found by table name."""
    try:
        return spec.source_table in tables and bool(apply_spec(spec, tables[spec.source_table]).columns)
    except (ValueError, AnalysisException, ParseException):
        return False


def store_views(specs: list[ViewSpec], store: TableStore, layers: dict[str, str]) -> None:
    """Keep the definition of every valid spec beside the tables of ``store``, in place of those kept before.

    ``layers`` says where each source table is.  Only the definition is stored: :func:`stored_view` applies it to what
    the table holds when the view is read, in any session that can read the store.
    """
    tables = {name: store.read(layer, name) for name, layer in layers.items()}
    rows = [(s.view_name, layers[s.source_table], *(getattr(s, f) for f in ViewSpec.__dataclass_fields__)) for s in specs if is_valid(s, tables)]
    fields = ["view_name", "layer", *ViewSpec.__dataclass_fields__]
    store.replace(store.spark.createDataFrame(rows, ", ".join(f"{f} string" for f in fields)).coalesce(1), *VIEWS)


def stored_views(spark: SparkSession, root: str) -> dict[str, tuple[ViewSpec, DataFrame]]:
    """The stored views under ``root`` by name, each over the current content of its table."""
    store = TableStore(spark, root)
    definitions = store.read(*VIEWS)
    layers = {r["view_name"]: r["layer"] for r in definitions.collect()}
    return {s.view_name: (s, apply_spec(s, store.read(layers[s.view_name], s.source_table))) for s in specs_from(definitions)}


def publish_views(specs: list[ViewSpec], tables: dict[str, DataFrame]) -> list[tuple]:
    """Create or replace one temporary view per valid spec; an invalid spec skips
    only its own view.  Returns (target_view_name, view_name, status, column_names)."""
    outcomes = []
    for spec in specs:
        source = tables.get(spec.source_table)
        try:
            if source is None:
                raise ValueError(f"unknown source table {spec.source_table}")
            view = apply_spec(spec, source)
        except (ValueError, AnalysisException, ParseException):
            outcomes.append((spec.target_view_name, spec.view_name, "skipped", None))
            continue
        view.createOrReplaceTempView("`" + spec.view_name.replace("`", "``") + "`")
        outcomes.append((spec.target_view_name, spec.view_name, "created", spec.display_names))
    return outcomes
