"""Validate the clustering features and standardise them into points."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark import runtime
from shelfspark.functions.coercion import coerce_boolean
from shelfspark.functions.formulas import with_expr_columns, named_exprs
from shelfspark.functions.vectors import array_expr
from shelfspark.operators.lookups import with_group_summary
from shelfspark.settings import DEFAULTS, Settings

POOLED = "all"
GENERAL = "general"
EXCISE = "excise"

# Grouping keys for processing each segment group independently.
SEGMENT_GROUP_KEYS = ("segment_group",)


def with_segment_group(products: DataFrame, separate_excise: bool = True) -> DataFrame:
    """Add ``segment_group``: ``general`` or ``excise``, or ``all`` if they are not separated."""
    group = F.lit(POOLED)
    if separate_excise:
        group = F.when(coerce_boolean(products, "is_excise"), EXCISE).otherwise(GENERAL)
    return products.withColumn("segment_group", group)


def is_finite_expr(column: str) -> str:
    """Return a SQL predicate that checks that ``column`` is neither NaN nor infinite."""
    return f"abs(CAST({column} AS DOUBLE)) < DOUBLE('Infinity')"


def is_usable(settings: Settings = DEFAULTS) -> Column:
    """Check that all features are finite, and non-negative if the log transform is enabled."""
    conditions = [is_finite_expr(name) for name in settings.features]
    if settings.log_transform:
        conditions += [f"{name} >= 0" for name in settings.features]
    return F.expr(f"({' AND '.join(conditions)}) IS TRUE")


def validate_features(products: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count each feature's null, NaN, infinite, negative and valid values.

    Raises:
        ValueError: In strict mode, if any product is not usable.
    """

    def counts_expr(name: str) -> str:
        return f"""struct(
            '{name}' AS feature,
            count_if({name} IS NULL) AS n_null,
            count_if(isnan({name})) AS n_nan,
            count_if(abs(CAST({name} AS DOUBLE)) = DOUBLE('Infinity')) AS n_infinite,
            count_if({is_finite_expr(name)} AND {name} < 0) AS n_negative,
            count_if({is_finite_expr(name)} AND {name} >= 0) AS n_valid)"""

    report = with_expr_columns(
        products.selectExpr(
            f"inline({array_expr(map(counts_expr, settings.features))})"
        ),
        passed="n_null + n_nan + n_infinite + n_negative = 0",
    )
    if settings.strict:
        _raise_on_invalid_values(report, settings.log_transform)
    return report


def _raise_on_invalid_values(report: DataFrame, log_transform: bool) -> None:
    errors = []
    for row in report.filter("NOT passed").collect():
        if n_non_finite := row.n_null + row.n_nan + row.n_infinite:
            errors.append(
                f"{row.feature} has {n_non_finite} null, NaN or infinite values"
            )
        if log_transform and row.n_negative:
            errors.append(
                f"{row.feature} must be non-negative, but {row.n_negative} are not"
            )
    if errors:
        raise ValueError(f"The features cannot be scaled: {'; '.join(errors)}.")


def filter_usable_products(
    products: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter out products that cannot be scaled, or raise ``ValueError`` on them in strict mode."""
    if settings.strict:
        validate_features(products, settings)
    return products.filter(is_usable(settings))


@dataclass(frozen=True)
class Scaler:
    """Standardises features to z-scores using fitted means and standard deviations.

    MLlib's scaler uses the sample standard deviation and cannot be fitted per group. This one uses
    the population standard deviation, and scales constant features to exactly 0.

    Attributes:
        statistics: ``n_products`` and the ``means`` and ``stds`` arrays, per ``keys``.
        keys: The grouping columns; each group is scaled independently.
        settings: Specifies the features and whether they are log-transformed.
    """

    statistics: DataFrame
    keys: tuple[str, ...]
    settings: Settings

    @classmethod
    def fit(
        cls,
        products: DataFrame,
        keys: Sequence[str] = (),
        settings: Settings = DEFAULTS,
    ) -> "Scaler":
        """Fit the scaler to usable ``products`` in a single aggregation."""
        feature_exprs = _transform_exprs(settings)
        statistics = products.groupBy(*keys).agg(
            *named_exprs(
                n_products="count(*)",
                means=array_expr(f"avg({expr})" for expr in feature_exprs),
                stds=array_expr(
                    f"if(min({name}) = max({name}), 0D, stddev_pop({expr}))"
                    for name, expr in zip(settings.features, feature_exprs, strict=True)
                ),
            )
        )
        return cls(statistics, tuple(keys), settings)

    @classmethod
    def from_table(
        cls, df: DataFrame, keys: Sequence[str], settings: Settings = DEFAULTS
    ) -> "Scaler":
        """Load a scaler from ``as_table`` output. Mismatched ``settings`` fail on evaluation."""
        transform_matches = f"transform = '{_transform_name(settings)}'"
        statistics = df.groupBy(*keys).agg(
            *named_exprs(
                n_products="max(n_products)",
                means=collect_features_expr("mean", settings, transform_matches),
                stds=collect_features_expr("std", settings, transform_matches),
            )
        )
        return cls(statistics, tuple(keys), settings)

    def materialized(self) -> "Scaler":
        """Return a copy with the statistics materialized for reuse."""
        return replace(self, statistics=runtime.materialize(self.statistics))

    def transform(self, products: DataFrame) -> DataFrame:
        """Add ``point``, the array of z-scores. It is null for groups not seen during fitting."""
        z_scores = array_expr(
            f"zeroifnull(try_divide({expr} - get(means, {index}), get(stds, {index})))"
            for index, expr in enumerate(_transform_exprs(self.settings))
        )
        joined = with_group_summary(
            products, self.statistics.drop("n_products"), self.keys
        )
        return joined.selectExpr(
            *products.columns, f"nvl2(stds, {z_scores}, NULL) AS point"
        )

    def as_table(self) -> DataFrame:
        """Return the statistics with one row per non-empty group and feature."""
        return self.statistics.filter("n_products > 0").selectExpr(
            *self.keys,
            f"'{_transform_name(self.settings)}' AS transform",
            unpivot_features_expr(
                self.settings,
                n_products="n_products",
                mean="means[{i}]",
                std="stds[{i}]",
            ),
        )


def _transform_name(settings: Settings) -> str:
    return "log1p" if settings.log_transform else "none"


def _transform_exprs(settings: Settings) -> list[str]:
    template = "log1p({})" if settings.log_transform else "CAST({} AS DOUBLE)"
    return [template.format(name) for name in settings.features]


def unpivot_features_expr(settings: Settings, **templates: str) -> str:
    """Return a SQL generator that emits one row per ``feature`` and one column per template.

    In a template, ``{i}`` is the feature's index and ``{name}`` is its column name.
    """

    def struct_expr(index: int, name: str) -> str:
        fields = (
            f"{template.format(i=index, name=name)} AS {alias}"
            for alias, template in templates.items()
        )
        return f"struct('{name}' AS feature, {', '.join(fields)})"

    return f"inline({array_expr(struct_expr(index, name) for index, name in enumerate(settings.features))})"


def collect_features_expr(
    column: str, settings: Settings, condition: str = "true"
) -> str:
    """Return an aggregate that reverses ``unpivot_features_expr`` and fails on missing features."""
    return array_expr(
        f"""coalesce(max({column}) FILTER (WHERE feature = '{name}' AND {condition}),
                     raise_error('The stored model does not match the settings for {name}.'))"""
        for name in settings.features
    )


def scale(
    products: DataFrame, keys: Sequence[str] = (), settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the usable products with a ``point`` column, standardised per ``keys``."""
    usable = filter_usable_products(products, settings)
    return Scaler.fit(usable, keys, settings).transform(usable)


def select_z_scores(scaled: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Select the product code and expand ``point`` into ``z_<feature>`` columns."""
    z_scores = (
        f"get(point, {index}) AS z_{name}"
        for index, name in enumerate(settings.features)
    )
    return scaled.selectExpr("product_code", *z_scores)


def compute_statistics_by_population(
    products: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute raw and log-transformed scaling statistics for all, general and excise products."""
    populations = with_segment_group(
        filter_usable_products(products, settings)
    ).selectExpr(
        f"explode(array('{POOLED}', segment_group)) AS population", *settings.features
    )
    log_statistics, raw_statistics = (
        Scaler.fit(
            populations, ["population"], replace(settings, log_transform=use_log)
        ).as_table()
        for use_log in (True, False)
    )
    return log_statistics.unionByName(raw_statistics)
