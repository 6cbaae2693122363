"""Two-sided significance tests between two groups in a DataFrame.

Both tests ignore null values and return one row per ``by`` key, or exactly one row without ``by``.
``group_a`` and ``group_b`` are literals, or columns when each key has its own pair of groups.
"""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricloom.functions.numbers import total
from metricloom.functions.p_values import normal_p_value, student_p_value
from metricloom.operators.ranking import with_running_totals

Group = Column | int | str


def sample_variance(value: Column) -> Column:
    """Return an aggregate expression for the sample variance of the non-null values.

    Merging partial variances can leave floating-point error when all values are equal. That case
    is set to exactly 0 so that a test does not divide by a spurious near-zero variance.
    """
    is_constant = (F.count(value) > 1) & (F.min(value) == F.max(value))
    return F.when(is_constant, 0.0).otherwise(F.var_samp(value))


def sample_moments(value: Column, suffix: str) -> list[Column]:
    """Return ``n_<suffix>``, ``mean_<suffix>`` and ``var_<suffix>`` aggregates, ignoring nulls."""
    return [
        F.count(value).alias(f"n_{suffix}"),
        F.avg(value).alias(f"mean_{suffix}"),
        sample_variance(value).alias(f"var_{suffix}"),
    ]


def _welch_t_and_dof(suffix_a: str, suffix_b: str) -> dict[str, Column]:
    """Build ``t`` and ``df`` expressions from the ``sample_moments`` columns of two groups."""
    se_squared = {
        suffix: F.try_divide(f"var_{suffix}", f"n_{suffix}")
        for suffix in (suffix_a, suffix_b)
    }
    diff_variance = F.when(
        se_squared[suffix_a] + se_squared[suffix_b] > 0,
        se_squared[suffix_a] + se_squared[suffix_b],
    )
    dof_terms = [
        F.try_divide(se_squared[suffix] ** 2, F.col(f"n_{suffix}") - 1)
        for suffix in (suffix_a, suffix_b)
    ]
    return {
        "t": (F.col(f"mean_{suffix_a}") - F.col(f"mean_{suffix_b}"))
        / F.sqrt(diff_variance),
        "df": F.try_divide(diff_variance**2, dof_terms[0] + dof_terms[1]),
    }


def with_welch_statistics(
    moments: DataFrame, suffix_a: str, suffix_b: str, prefix: str = ""
) -> DataFrame:
    """Add ``t``, ``df`` and ``p_value`` columns for group A versus B, with an optional prefix."""
    statistics = {
        prefix + name: expr
        for name, expr in _welch_t_and_dof(suffix_a, suffix_b).items()
    }
    p_value = student_p_value(*map(F.col, statistics))
    return moments.withColumns(statistics).withColumn(f"{prefix}p_value", p_value)


def welch_test(
    df: DataFrame,
    value_col: str,
    group_a: Group,
    group_b: Group,
    group: str = "exp_group",
    by: Sequence[str] = (),
) -> DataFrame:
    """Run Welch's unequal-variance t-test on the mean of group A minus the mean of group B.

    Returns each group's ``n``, ``mean`` and ``var``, then ``t``, ``df`` and ``p_value``. The last
    three are null if either group has fewer than two values or both have zero variance.
    """
    moments_a = sample_moments(F.when(F.col(group) == group_a, F.col(value_col)), "a")
    moments_b = sample_moments(F.when(F.col(group) == group_b, F.col(value_col)), "b")
    moments = df.groupBy(*by).agg(*chain(*zip(moments_a, moments_b)))
    return with_welch_statistics(moments, "a", "b")


def mann_whitney_test(
    df: DataFrame,
    value_col: str,
    group_a: Group,
    group_b: Group,
    group: str = "exp_group",
    by: Sequence[str] = (),
    copies: Column | int = 1,
) -> DataFrame:
    """Run a Mann-Whitney U test using the normal approximation with tie and continuity corrections.

    ``u`` counts the (A, B) value pairs where A is larger, with ties counting as half, and
    ``prob_greater`` is the share where A is strictly larger. To avoid a cross join, each distinct
    value's count in A is multiplied by the count of smaller values in B. ``p_value`` is null if
    either group is empty or all values tie. ``copies`` is the frequency weight of each row.
    """
    weight = F.when(F.col(value_col).isNotNull(), copies)
    counts = df.groupBy(*by, value_col).agg(
        total(F.when(F.col(group) == group_a, weight)).alias("in_a"),
        total(F.when(F.col(group) == group_b, weight)).alias("in_b"),
    )
    # Cast to double because products of counts can overflow a long.
    count_a = F.col("in_a").cast("double")
    tie_count = count_a + F.col("in_b")
    sums = (
        with_running_totals(counts, value_col, ["in_b"], by)
        .groupBy(*by)
        .agg(
            total("in_a").alias("n_a"),
            total("in_b").alias("n_b"),
            total(count_a * F.col("in_b_below")).alias("wins"),
            total(count_a * F.col("in_b")).alias("draws"),
            total(tie_count**3 - tie_count).alias("tie_term"),
            F.count_if(tie_count > 0).alias("distinct_values"),
        )
    )
    n_pairs = F.col("n_a").cast("double") * F.col("n_b")
    n_total = (F.col("n_a") + F.col("n_b")).cast("double")
    u = F.col("wins") + F.col("draws") / 2
    variance = (
        n_pairs / 12 * (n_total + 1 - F.try_divide("tie_term", n_total * (n_total - 1)))
    )
    z = F.try_divide(
        F.greatest(F.abs(u - n_pairs / 2) - 0.5, F.lit(0.0)), F.sqrt(variance)
    )
    return sums.select(
        *by,
        "n_a",
        "n_b",
        u.alias("u"),
        F.try_divide("wins", n_pairs).alias("prob_greater"),
        F.when((n_pairs > 0) & (F.col("distinct_values") > 1), normal_p_value(z)).alias(
            "p_value"
        ),
    )


def rename_group_columns(
    result: DataFrame, group_a: int | str, group_b: int | str
) -> DataFrame:
    """Replace the ``_a`` and ``_b`` column suffixes in a test result with the group names."""
    rename_map = {
        column: f"{column.removesuffix(suffix)}_{group}"
        for suffix, group in (("_a", group_a), ("_b", group_b))
        for column in result.columns
        if column.endswith(suffix)
    }
    return result.toDF(*[rename_map.get(column, column) for column in result.columns])
