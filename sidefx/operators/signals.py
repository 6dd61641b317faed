"""Disproportionality screens over drug and side effect pairs.

For a drug x and an effect e, reports are split four ways: a with both,
b with x but not e, c with e but not x, d with neither. The universe is the
reports naming at least one canonical drug and at least one effect. Only a
(one aggregate over the report x drug x effect join) needs the big join; b, c
and d follow from per-drug and per-effect report counts and the universe size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def universe(report_drugs: DataFrame, report_effects: DataFrame) -> tuple[DataFrame, DataFrame]:
    """report_drugs and report_effects restricted to reports that have both."""
    with_drug = report_drugs.select("patientid").distinct()
    with_effect = report_effects.select("patientid").distinct()
    drugs = report_drugs.join(with_effect, "patientid", "left_semi")
    effects = report_effects.join(with_drug, "patientid", "left_semi")
    return drugs, effects


def drug_event_counts(report_drugs: DataFrame, report_effects: DataFrame, in_universe: bool = False) -> DataFrame:
    """The 2x2 table of every (drug, effect) reported together: a, b, c, d and n.

    With `in_universe` the inputs are already restricted to reports naming
    both a drug and an effect.
    """
    drugs, effects = (report_drugs, report_effects) if in_universe else universe(report_drugs, report_effects)
    a = drugs.join(effects, "patientid").groupBy("drug_short_name", "side_effect").agg(F.count(F.lit(1)).alias("a"))
    n_x = drugs.groupBy("drug_short_name").agg(F.count(F.lit(1)).alias("n_x"))
    n_e = effects.groupBy("side_effect").agg(F.count(F.lit(1)).alias("n_e"))
    # The size of the universe, as a scalar subquery.
    n = drugs.select("patientid").distinct().agg(F.count(F.lit(1))).scalar()
    t = a.join(n_x, "drug_short_name").join(n_e, "side_effect")
    return t.select(
        "drug_short_name",
        "side_effect",
        "a",
        (F.col("n_x") - F.col("a")).alias("b"),
        (F.col("n_e") - F.col("a")).alias("c"),
        (n - F.col("n_x") - F.col("n_e") + F.col("a")).alias("d"),
        n.alias("n"),
    )


def _d(c: str) -> Column:
    return F.col(c).cast("double")


def prr_columns() -> list[Column]:
    a, b, c, d, n = _d("a"), _d("b"), _d("c"), _d("d"), _d("n")
    prr = F.when(c > 0, (a / (a + b)) / (c / (c + d)))
    denom = (a + b) * (c + d) * (a + c) * (b + d)
    chi2 = F.when(denom > 0, n * F.pow(F.abs(a * d - b * c) - n / 2, 2) / denom)
    signal = F.coalesce((F.col("a") >= 3) & (prr >= 2) & (chi2 >= 4), F.lit(False))
    return [prr.alias("prr"), chi2.alias("chi2"), signal.alias("signal")]


def prr_signals(counts: DataFrame, min_a: int = 3) -> DataFrame:
    """Proportional reporting ratio with Yates-corrected chi-square; signal when PRR >= 2 and chi2 >= 4."""
    return counts.where(F.col("a") >= min_a).select("drug_short_name", "side_effect", "a", *prr_columns())


def signal_cases(signals: DataFrame, report_drugs: DataFrame, report_effects: DataFrame, reports: DataFrame) -> DataFrame:
    """The reports behind every signalling pair, each once, with the other drugs they name.

    Signals are gathered per drug and effects per report, both bounded by the
    effect vocabulary, and a report's share of a drug's signals is the common part
    of the two lists. So rows stay with their report, and a pair that most reports
    name is spread over all tasks.
    """
    flagged = signals.where("signal").groupBy("drug_short_name").agg(F.collect_set("side_effect").alias("flagged"))
    named = report_effects.groupBy("patientid").agg(F.collect_set("side_effect").alias("named"))
    drugs = report_drugs.groupBy("patientid").agg(F.array_sort(F.collect_set("drug_short_name")).alias("drugs"))
    found = report_drugs.join(flagged, "drug_short_name").join(named, "patientid").select(
        "patientid", "drug_short_name", F.explode(F.array_intersect("flagged", "named")).alias("side_effect")
    )
    details = ["safetyreportid", "receivedate", "age", "sex", "country", "seriousness", "death"]
    return found.join(drugs, "patientid").join(reports.select("patientid", *details), "patientid").select(
        "drug_short_name", "side_effect", "patientid", *details, F.array_remove("drugs", F.col("drug_short_name")).alias("other_drugs")
    )


def reporting_surges(report_drugs: DataFrame, report_effects: DataFrame, reports: DataFrame, min_reports: int = 5) -> DataFrame:
    """Months in which a pair was reported far more often than in the twelve months before.

    expected is the mean of those months, and a surge exceeds it by more than
    three times its square root, the spread of chance counts. The first year of
    all reports has no full year before it and is left out. The inputs hold
    reports naming both a drug and an effect.
    """
    month = F.trunc("receivedate", "month")
    dated = report_drugs.join(reports.where("receivedate is not null").select("patientid", month.alias("month")), "patientid")
    first = dated.agg(F.min("month")).scalar()
    pair = ["drug_short_name", "side_effect"]
    counts = dated.join(report_effects, "patientid").groupBy(*pair, "month").agg(F.count(F.lit(1)).alias("reports"))
    number = F.year("month") * 12 + F.month("month")
    # One row per pair and month, so the window is bounded by time.
    year = Window.partitionBy(*pair).orderBy("_m").rangeBetween(-12, -1)
    expected = F.coalesce(F.sum("reports").over(year), F.lit(0)) / 12
    return (
        counts.withColumn("_m", number)
        .withColumn("expected", expected)
        .where((F.col("reports") >= min_reports) & (F.col("reports") > F.col("expected") + 3 * F.sqrt("expected")) & (F.col("month") >= F.add_months(first, 12)))
        .select(*pair, "month", "reports", "expected", F.when(F.col("expected") > 0, F.col("reports") / F.col("expected")).alias("ratio"))
    )


def class_effects(signals: DataFrame, classes: DataFrame) -> DataFrame:
    """Per drug class and effect, which of the class's drugs signal, and whether that is an effect of the class.

    `classes` are distinct (pharm_class, drug_short_name) of reported drugs. An
    effect is the class's if at least two drugs and half of the class signal for it.
    """
    sizes = classes.groupBy("pharm_class").agg(F.count(F.lit(1)).alias("drugs"))
    found = signals.where("signal").select("drug_short_name", "side_effect").join(classes, "drug_short_name")
    named = found.groupBy("pharm_class", "side_effect").agg(F.array_sort(F.collect_set("drug_short_name")).alias("signal_drugs"))
    n = F.size("signal_drugs")
    return named.join(sizes, "pharm_class").select(
        "pharm_class", "side_effect", "drugs", "signal_drugs", (n / F.col("drugs")).alias("share"), ((n >= 2) & (2 * n >= F.col("drugs"))).alias("class_effect")
    )


def ror_signals(counts: DataFrame, min_a: int = 3, z: float = 1.96) -> DataFrame:
    """Reporting odds ratio with a 95% interval; signal when the lower bound exceeds 1."""
    a, b, c, d = _d("a"), _d("b"), _d("c"), _d("d")
    rows = counts.where((F.col("a") >= min_a) & (F.col("b") > 0) & (F.col("c") > 0) & (F.col("d") > 0))
    ror = (a * d) / (b * c)
    s = F.sqrt(1 / a + 1 / b + 1 / c + 1 / d)
    return rows.select(
        "drug_short_name",
        "side_effect",
        "a",
        ror.alias("ror"),
        F.exp(F.log(ror) - z * s).alias("ror_lower"),
        F.exp(F.log(ror) + z * s).alias("ror_upper"),
        (F.exp(F.log(ror) - z * s) > 1).alias("signal"),
    )


def information_component(counts: DataFrame) -> DataFrame:
    """Shrunk log2 observed-to-expected ratio with its lower credibility bound ic025."""
    a, b, c, n = _d("a"), _d("b"), _d("c"), _d("n")
    expected = (a + b) * (a + c) / n
    ic = F.log2((a + 0.5) / (expected + 0.5))
    ic025 = ic - 3.3 * F.pow(a + 0.5, -0.5) - 2 * F.pow(a + 0.5, -1.5)
    return counts.where(F.col("a") >= 1).select(
        "drug_short_name",
        "side_effect",
        "a",
        expected.alias("expected"),
        ic.alias("ic"),
        ic025.alias("ic025"),
        (ic025 > 0).alias("signal"),
    )


# ---- Empirical Bayes geometric mean (gamma-Poisson shrinkage) ----


def _lgamma(x: Column) -> Column:
    """log Gamma(x) for x > 0 as a column expression.

    Shifts x up by 6 with the recurrence, then uses Stirling's series, which
    is accurate to about 1e-10 there.
    """
    z = x + 6
    series = (z - 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * F.pow(z, 3)) + 1 / (1260 * F.pow(z, 5))
    shift = F.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))
    return series - shift


def _digamma(x: Column) -> Column:
    """psi(x) for x > 0: recurrence up by 6, then the asymptotic series."""
    z = x + 6
    series = F.log(z) - 1 / (2 * z) - 1 / (12 * F.pow(z, 2)) + 1 / (120 * F.pow(z, 4)) - 1 / (252 * F.pow(z, 6))
    shift = 1 / x + 1 / (x + 1) + 1 / (x + 2) + 1 / (x + 3) + 1 / (x + 4) + 1 / (x + 5)
    return series - shift


def _log_nb(n: Column, e: Column, alpha: float, beta: float) -> Column:
    """log of the negative binomial probability of count n with mean alpha/beta * e."""
    a = F.lit(alpha)
    return (
        _lgamma(a + n) - _lgamma(a) - _lgamma(n + 1)
        + n * F.log(e / (e + beta)) + a * F.log(F.lit(beta) / (e + beta))
    )


def ebgm_summary(counts: DataFrame, exact_below: int = 200, bins_per_decade: int = 50, e_bins_per_unit: int = 10) -> DataFrame:
    """A compact summary of (a, expected) for fitting the prior.

    Pairs fall into cells: a exactly below `exact_below` and in logarithmic
    bins above it; the expected count in bins of 1/`e_bins_per_unit` on the
    natural-log scale. Each cell keeps the mean a, the mean expected count and
    its number of pairs. The number of cells is bounded by the ranges of a and
    E, not by the number of pairs, so the summary can go to the driver.
    """
    expected = (_d("a") + _d("b")) * (_d("a") + _d("c")) / _d("n")
    cells = counts.select(F.col("a"), expected.alias("e")).where(F.col("e") > 0)
    a_bin = F.when(F.col("a") < exact_below, F.col("a")).otherwise(
        F.lit(exact_below) + F.floor(F.log10(F.col("a") / exact_below) * bins_per_decade)
    )
    e_bin = F.floor(F.log(F.col("e")) * e_bins_per_unit)
    return cells.groupBy(a_bin.alias("a_bin"), e_bin.alias("e_bin")).agg(
        F.avg("a").alias("a"), F.avg("e").alias("e"), F.count(F.lit(1)).alias("w")
    )


def _np_lgamma(x):
    """log Gamma for positive NumPy arrays (shift by 6, then Stirling's series)."""
    import numpy as np

    z = x + 6.0
    series = (z - 0.5) * np.log(z) - z + 0.5 * np.log(2 * np.pi) + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5))


def fit_gamma_mixture(summary_rows: list[tuple[float, float, int]], iterations: int = 400) -> tuple[float, float, float, float, float]:
    """Maximum marginal likelihood fit of a two-gamma mixture prior (DuMouchel).

    `summary_rows` holds (a, expected, weight) cells from `ebgm_summary`. The
    fit runs a compass search on the log parameters with NumPy over those cells.
    Only pairs that were reported are known, so each cell's likelihood is that of
    its count given that the count is not zero.
    """
    import numpy as np

    n = np.array([r[0] for r in summary_rows], dtype=float)
    e = np.array([r[1] for r in summary_rows], dtype=float)
    w = np.array([r[2] for r in summary_rows], dtype=float)
    lg_n1 = _np_lgamma(n + 1)

    def log_nb(alpha, beta):
        return (
            _np_lgamma(alpha + n) - _np_lgamma(np.array([alpha]))[0] - lg_n1
            + n * np.log(e / (e + beta)) + alpha * np.log(beta / (e + beta))
        )

    def nll(theta):
        a1, b1, a2, b2 = np.exp(theta[:4])
        p = 1 / (1 + np.exp(-theta[4]))
        l1 = np.log(p) + log_nb(a1, b1)
        l2 = np.log(1 - p) + log_nb(a2, b2)
        m = np.maximum(l1, l2)
        none = p * (b1 / (e + b1)) ** a1 + (1 - p) * (b2 / (e + b2)) ** a2
        return -np.sum(w * (m + np.log(np.exp(l1 - m) + np.exp(l2 - m)) - np.log(np.maximum(1 - none, 1e-300))))

    theta = np.array([np.log(0.2), np.log(0.1), np.log(2.0), np.log(4.0), 0.0])
    best = nll(theta)
    step = 1.0
    for _ in range(iterations):
        improved = False
        for i in range(5):
            for sign in (1, -1):
                trial = theta.copy()
                trial[i] += sign * step
                v = nll(trial)
                if np.isfinite(v) and v < best:
                    theta, best, improved = trial, v, True
        if not improved:
            step /= 2
            if step < 1e-6:
                break
    a1, b1, a2, b2 = (float(v) for v in np.exp(theta[:4]))
    p = float(1 / (1 + np.exp(-theta[4])))
    return a1, b1, a2, b2, p


def ebgm_signals(counts: DataFrame, prior: tuple[float, float, float, float, float], threshold: float = 2.0) -> DataFrame:
    """EBGM per pair under a fitted prior, and a signal when EBGM >= threshold.

    The posterior of the reporting ratio is a mixture of two gammas; EBGM is
    exp of its mean log. Computed as column expressions, so it stays in codegen.
    """
    a1, b1, a2, b2, p = prior
    expected = (_d("a") + _d("b")) * (_d("a") + _d("c")) / _d("n")
    rows = counts.where(F.col("a") >= 1).withColumn("e", expected).withColumn("na", _d("a"))
    l1 = F.log(F.lit(p)) + _log_nb(F.col("na"), F.col("e"), a1, b1)
    l2 = F.log(F.lit(1 - p)) + _log_nb(F.col("na"), F.col("e"), a2, b2)
    q = 1 / (1 + F.exp(l2 - l1))
    mean_log = q * (_digamma(a1 + F.col("na")) - F.log(b1 + F.col("e"))) + (1 - q) * (
        _digamma(a2 + F.col("na")) - F.log(b2 + F.col("e"))
    )
    ebgm = F.exp(mean_log)
    return rows.select(
        "drug_short_name",
        "side_effect",
        "a",
        F.col("e").alias("expected"),
        q.alias("q1"),
        ebgm.alias("ebgm"),
        (ebgm >= threshold).alias("signal"),
    )


# ---- When did a pair first signal ----


def first_signal_quarter(
    report_drugs: DataFrame, report_effects: DataFrame, reports: DataFrame, min_a: int = 3, in_universe: bool = False
) -> DataFrame:
    """For each pair that ever meets the PRR rule on reports received by a quarter's end,
    the first such quarter and a at that time.

    Counts are built per quarter of receipt and accumulated with running sums,
    so each report is read once. A pair's count a never decreases, so its
    quarter grid starts at the first quarter where a reaches `min_a`; pairs
    that never do are dropped before the grid is built. The grid is bounded by
    pairs times quarters.
    """
    drugs, effects = (report_drugs, report_effects) if in_universe else universe(report_drugs, report_effects)
    quarters = reports.where(F.col("receivedate").isNotNull()).select(
        "patientid", F.trunc("receivedate", "quarter").alias("q")
    )
    qd = drugs.join(quarters, "patientid")
    qe = effects.join(quarters, "patientid")
    pair = ["drug_short_name", "side_effect"]
    a_inc = qd.join(effects, "patientid").groupBy(*pair, "q").agg(F.count(F.lit(1)).alias("da"))
    x_inc = qd.groupBy("drug_short_name", "q").agg(F.count(F.lit(1)).alias("dx"))
    e_inc = qe.groupBy("side_effect", "q").agg(F.count(F.lit(1)).alias("de"))
    n_inc = qd.select("patientid", "q").distinct().groupBy("q").agg(F.count(F.lit(1)).alias("dn"))

    def running(df: DataFrame, keys: list[str], inc: str, out: str) -> DataFrame:
        w = Window.partitionBy(*keys).orderBy("q").rowsBetween(Window.unboundedPreceding, 0)
        return df.withColumn(out, F.sum(inc).over(w))

    # Quarters where a pair's running count first reaches min_a, and the count
    # accumulated before that quarter.
    a_sparse = running(a_inc, pair, "da", "a_run")
    starts = (
        a_sparse.where(F.col("a_run") >= min_a)
        .groupBy(*pair)
        .agg(F.min_by(F.struct("q", (F.col("a_run") - F.col("da")).alias("base")), "q").alias("s"))
        .select(*pair, F.col("s.q").alias("start_q"), F.col("s.base").alias("base"))
    )
    # The last quarter with reports, as a scalar subquery.
    last_q = n_inc.agg(F.max("q")).scalar()
    grid = starts.select(*pair, "base", F.explode(F.sequence("start_q", last_q, F.expr("INTERVAL 3 MONTHS"))).alias("q"))
    a_grid = grid.join(a_inc, [*pair, "q"], "left").fillna(0, ["da"])
    a_cum = running(a_grid, pair, "da", "a_run").select(*pair, "q", (F.col("base") + F.col("a_run")).alias("a"))

    # One row per quarter with reports, so this window is bounded by time.
    n_cum = n_inc.withColumn("n", F.sum("dn").over(Window.orderBy("q").rowsBetween(Window.unboundedPreceding, 0))).drop("dn")
    x_cum = running(x_inc, ["drug_short_name"], "dx", "n_x").drop("dx")
    e_cum = running(e_inc, ["side_effect"], "de", "n_e").drop("de")

    # Per-drug and per-effect totals change only in quarters with reports; each is
    # carried forward over its own quarters, which are few beside those of the pairs.
    def carried(df: DataFrame, key: str, col: str) -> DataFrame:
        quarters = df.groupBy(key).agg(F.min("q").alias("q")).select(key, F.explode(F.sequence("q", last_q, F.expr("INTERVAL 3 MONTHS"))).alias("q"))
        w = Window.partitionBy(key).orderBy("q").rowsBetween(Window.unboundedPreceding, 0)
        return quarters.join(df, [key, "q"], "left").withColumn(col, F.last(col, ignorenulls=True).over(w))

    x_all = carried(x_cum, "drug_short_name", "n_x")
    e_all = carried(e_cum, "side_effect", "n_e")
    t = (
        a_cum.join(x_all, ["drug_short_name", "q"])
        .join(e_all, ["side_effect", "q"])
        # n_cum holds one row per quarter.
        .join(F.broadcast(n_cum), "q")
        .fillna(0, ["n_x", "n_e"])
        .select(
            *pair,
            "q",
            "a",
            (F.col("n_x") - F.col("a")).alias("b"),
            (F.col("n_e") - F.col("a")).alias("c"),
            (F.col("n") - F.col("n_x") - F.col("n_e") + F.col("a")).alias("d"),
            "n",
        )
    )
    hits = t.select(*pair, "q", "a", *prr_columns()).where(F.col("signal"))
    first = hits.groupBy(*pair).agg(F.min_by(F.struct("q", "a"), "q").alias("f"))
    return first.select(*pair, F.col("f.q").alias("first_quarter"), F.col("f.a").cast("long").alias("a"))
