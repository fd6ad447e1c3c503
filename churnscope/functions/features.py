"""Row-local churn features as Spark column expressions.

Every rule is a Catalyst expression on clean account columns, so the whole
feature table is one projection inside generated code. Divisions use
``try_divide``: a zero denominator (the -1 ticket sentinel makes
``tickets_soporte + 1`` zero) gives null instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnscope.schema import KNOWN_SEGMENTS, Q_LIGHT, Q_PASSIVE, Q_PROTECT, Q_TOP, RISK_THRESHOLD


def c(name: str) -> Column:
    return F.col(name)


def ratio(num: Column, den: Column) -> Column:
    """num / den as double, null when den is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def rfm_recency() -> Column:
    return ratio(F.lit(1.0), 1 + c("dias_sin_login"))


def rfm_frequency() -> Column:
    return ratio(c("logins_30d"), c("tenure_meses") + 1)


def mrr() -> Column:
    """Monthly recurring revenue: price per user times users."""
    return c("plan_precio") * c("num_usuarios").cast("double")


def delta_logins() -> Column:
    return c("logins_30d") - c("logins_30d_previos")


def pct_cambio_logins() -> Column:
    return ratio(delta_logins(), c("logins_30d_previos") + 1)


def delta_nps() -> Column:
    return c("nps_actual") - c("nps_30d_atras")


def tasa_resolucion() -> Column:
    return ratio(c("tickets_resueltos"), c("tickets_soporte") + 1)


def tasa_completacion() -> Column:
    return ratio(c("sesiones_completadas"), c("sesiones_30d") + 1)


def tickets_sin_resolver() -> Column:
    return c("tickets_soporte") - c("tickets_resueltos")


def friccion_score() -> Column:
    """Weighted friction: unresolved tickets, payment failures, downgrades."""
    return 2 * tickets_sin_resolver() + 3 * c("fallos_pago") + 4 * c("degradaciones")


def profundidad_producto() -> Column:
    """Product depth: features used, integrations and log API volume."""
    return (
        c("features_usados") / 20.0
        + c("num_integraciones") / 10.0
        + F.log1p(c("api_calls_30d").cast("double")) / 15.0
    )


def en_periodo_renovacion() -> Column:
    return c("dias_renovacion").between(-30, 60).cast("int")


def contrato_vencido() -> Column:
    return (c("dias_renovacion") < 0).cast("int")


def ltv_estimado() -> Column:
    """Lifetime value: MRR times tenure, tenure counted at least one month."""
    return mrr() * F.greatest(c("tenure_meses"), F.lit(1)).cast("double")


def segment_flags() -> list[Column]:
    """seg_<name> = 1 when segmento equals the name exactly, else 0."""
    return [
        F.coalesce((c("segmento") == F.lit(s)).cast("int"), F.lit(0)).alias(f"seg_{s}")
        for s in KNOWN_SEGMENTS
    ]


def nps_categoria() -> Column:
    """Right-closed ranges: (-1, 6] Detractor, (6, 8] Pasivo, (8, 10] Promotor."""
    x = c("nps_actual")
    return (
        F.when((x > -1) & (x <= 6), F.lit("Detractor"))
        .when((x > 6) & (x <= 8), F.lit("Pasivo"))
        .when((x > 8) & (x <= 10), F.lit("Promotor"))
    )


def engagement_score(max_freq: Column, max_depth: Column, max_referrals: Column) -> Column:
    """Weighted engagement; three terms scaled by their month maximum."""
    return (
        0.25 * c("rfm_frequency") / (max_freq + 1e-6)
        + 0.20 * c("tasa_completacion")
        + 0.20 * c("profundidad_producto") / (max_depth + 1e-6)
        + 0.15 * c("nps_actual") / 10.0
        + 0.10 * c("referidos_dados") / (max_referrals + 1e-6)
        + 0.10 * c("rfm_recency")
    )


def rfm_class(r: Column, f: Column, m: Column) -> Column:
    """RFM class from the three 1-5 scores; the first matching rule wins."""
    return (
        F.when((r >= 4) & (f >= 4) & (m >= 4), F.lit("VIP"))
        .when((r >= 4) & (f >= 4), F.lit("Fiel activo"))
        .when(r >= 4, F.lit("Reciente"))
        .when(m >= 4, F.lit("Ballena"))
        .when(r >= 3, F.lit("En riesgo"))
        .when((r <= 2) & (f <= 2), F.lit("Dormido"))
        .otherwise(F.lit("Perdido"))
    )


def cuadrante(score: Column, ltv: Column, ltv_median: Column) -> Column:
    """Risk-by-value quadrant: risk at 0.40, value at the month's LTV median."""
    risky = score >= RISK_THRESHOLD
    valuable = ltv >= ltv_median
    return (
        F.when(risky & valuable, F.lit(Q_TOP))
        .when(risky, F.lit(Q_LIGHT))
        .when(valuable, F.lit(Q_PROTECT))
        .otherwise(F.lit(Q_PASSIVE))
    )


def psi_label(psi: Column) -> Column:
    return F.when(psi < 0.10, F.lit("Estable")).when(psi < 0.20, F.lit("Leve")).otherwise(F.lit("Reentrenar"))


def uplift_class(uplift: Column) -> Column:
    return (
        F.when(uplift > 0.05, F.lit("Persuadible"))
        .when(uplift > 0, F.lit("Poco persuadible"))
        .otherwise(F.lit("No intervenir"))
    )
