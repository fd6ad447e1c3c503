"""Column contracts of the account export and of the derived tables.

The account export keeps the Spanish column names the analytics team and the
downstream dashboards already use; every module refers to them through the
lists below so that a renamed column fails in one place.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Twenty integer measures of the export, in export order. Null becomes 0.
COUNT_COLUMNS = [
    "tenure_meses",
    "num_usuarios",
    "logins_30d",
    "logins_30d_previos",
    "features_usados",
    "tickets_soporte",
    "tickets_resueltos",
    "nps_actual",
    "nps_30d_atras",
    "paginas_visitadas",
    "sesiones_30d",
    "sesiones_completadas",
    "api_calls_30d",
    "dias_sin_login",
    "dias_renovacion",
    "num_integraciones",
    "fallos_pago",
    "degradaciones",
    "referidos_dados",
    "churn",
]

# Column order of a clean account row (one per account and snapshot month).
CLEAN_COLUMNS = [
    "cliente_id",
    "snapshot_month",
    "segmento",
    "region",
    "tenure_meses",
    "plan_precio",
    "num_usuarios",
    "logins_30d",
    "logins_30d_previos",
    "features_usados",
    "tickets_soporte",
    "tickets_resueltos",
    "nps_actual",
    "nps_30d_atras",
    "paginas_visitadas",
    "sesiones_30d",
    "sesiones_completadas",
    "api_calls_30d",
    "dias_sin_login",
    "dias_renovacion",
    "num_integraciones",
    "fallos_pago",
    "degradaciones",
    "referidos_dados",
    "tiempo_al_evento",
    "churn",
    "exported_at",
    "notas",
]


def _field(name: str) -> T.StructField:
    if name in COUNT_COLUMNS:
        return T.StructField(name, T.LongType(), True)
    if name == "snapshot_month":
        return T.StructField(name, T.DateType(), True)
    if name == "tiempo_al_evento":
        return T.StructField(name, T.DoubleType(), True)
    if name == "exported_at":
        return T.StructField(name, T.TimestampNTZType(), True)
    return T.StructField(name, T.StringType(), True)


# Raw monthly export as delivered: the price is text and may be dirty.
RAW_ACCOUNTS_SCHEMA = T.StructType([_field(c) for c in CLEAN_COLUMNS])

# Columns a raw export must carry; the rest (notas) are optional.
REQUIRED_ACCOUNT_COLUMNS = [c for c in CLEAN_COLUMNS if c != "notas"]

SCORE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("score_id", T.LongType(), True),
        T.StructField("cliente_id", T.StringType(), True),
        T.StructField("model_id", T.LongType(), True),
        T.StructField("scored_at", T.TimestampNTZType(), True),
        T.StructField("ingested_at", T.TimestampNTZType(), True),
        T.StructField("score", T.DoubleType(), True),
        T.StructField("source", T.StringType(), True),
        T.StructField("workspace", T.StringType(), True),
    ]
)

CAMPAIGN_SCHEMA = T.StructType(
    [
        T.StructField("assignment_id", T.LongType(), True),
        T.StructField("cliente_id", T.StringType(), True),
        T.StructField("campaign", T.StringType(), True),
        T.StructField("arm", T.StringType(), True),
        T.StructField("assigned_at", T.TimestampNTZType(), True),
        T.StructField("channel", T.StringType(), True),
    ]
)

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.LongType(), True),
        T.StructField("model_name", T.StringType(), True),
        T.StructField("role", T.StringType(), True),
        T.StructField("trained_at", T.TimestampNTZType(), True),
        T.StructField("n_features", T.IntegerType(), True),
    ]
)

# The 29 model inputs, in the order the models, drift report and
# explanations use.
FEATURES = [
    "tenure_meses",
    "plan_precio",
    "num_usuarios",
    "logins_30d",
    "delta_logins",
    "pct_cambio_logins",
    "features_usados",
    "tickets_sin_resolver",
    "tasa_resolucion",
    "delta_nps",
    "nps_actual",
    "tasa_completacion",
    "dias_sin_login",
    "fallos_pago",
    "degradaciones",
    "num_integraciones",
    "en_periodo_renovacion",
    "contrato_vencido",
    "rfm_total",
    "engagement_score",
    "friccion_score",
    "profundidad_producto",
    "ltv_estimado",
    "referidos_dados",
    "api_calls_30d",
    "seg_Enterprise",
    "seg_SMB",
    "seg_Startup",
    "seg_Individual",
]

# Version of the formulas behind FEATURES. Raise it when one changes: models
# fitted on the old values are then fitted anew instead of reloaded.
FEATURE_RULES = 1

# The four customer segments the model matrix one-hot encodes.
KNOWN_SEGMENTS = ["Enterprise", "SMB", "Startup", "Individual"]

# Strategic quadrants of churn risk against customer value.
Q_TOP = "Máxima Prioridad"
Q_LIGHT = "Intervención Ligera"
Q_PROTECT = "Proteger Relación"
Q_PASSIVE = "Monitoreo Pasivo"
QUADRANTS = [Q_TOP, Q_LIGHT, Q_PROTECT, Q_PASSIVE]

# Recommended action per quadrant.
QUADRANT_ACTIONS = {
    "Máxima Prioridad": "Account manager + oferta personalizada urgente",
    "Proteger Relación": "Programa de fidelización y acceso anticipado a features",
    "Intervención Ligera": "Campaña automatizada de bajo costo",
    "Monitoreo Pasivo": "Email automático mensual, sin acción activa",
}

# Churn score at or above which an account counts as high risk.
RISK_THRESHOLD = 0.40
