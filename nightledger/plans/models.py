"""Learning and scoring jobs: cancellation risk, occupancy forecast, booking
anomaly scores, tenant segments and the tenant–property graph.

Models are Spark ML pipelines (distributed fitting, Arrow-free JVM scoring);
features are built with DataFrame aggregates that combine map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightledger.functions.text import is_cancelled
from nightledger.operators.components import connected_components
from nightledger.plans.bookings import live_bookings
from nightledger.plans.rooms import room_lifecycle
from nightledger.session import with_known_size

CATEGORICAL = ("checkin_weekday", "checkin_month", "stay_band", "room_type", "property_city", "property_name")
# Upper bounds (nights) of the stay-length bands used as a categorical feature.
STAY_BANDS = (1, 2, 4, 7, 14, 30, 90)
# Values are hashed into this many features, so the model's size doesn't grow with the number of properties.
HASHED_FEATURES = 1 << 16


def _room_features(stg_rooms: DataFrame, stg_properties: DataFrame) -> DataFrame:
    """One feature row per room id (the smallest lifecycle row when a room repeats)."""
    lc = room_lifecycle(stg_rooms, stg_properties).where(F.col("room_id").isNotNull())
    best = lc.groupBy("room_id").agg(
        F.min(F.struct("property_name", "property_city", "room_type")).alias("r")
    )
    return best.select(
        "room_id",
        F.col("r.room_type").alias("room_type"),
        F.col("r.property_city").alias("property_city"),
        F.col("r.property_name").alias("property_name"),
    )


def stay_band(nights) -> F.Column:
    expr = None
    for upper in STAY_BANDS:
        cond = nights <= upper
        expr = F.when(cond, F.lit(f"<={upper}")) if expr is None else expr.when(cond, F.lit(f"<={upper}"))
    return expr.otherwise(F.lit(f">{STAY_BANDS[-1]}"))


def cancellation_features(current: DataFrame, stg_rooms: DataFrame, stg_properties: DataFrame) -> DataFrame:
    """Allowed features of bookings with at least one night, and the label (status exactly CANCELLED)."""
    b = current.where(F.col("check_in_date") < F.col("check_out_date"))
    nights = F.datediff("check_out_date", "check_in_date")
    joined = b.join(_room_features(stg_rooms, stg_properties), "room_id", "left")
    return joined.select(
        "id",
        "check_in_date",
        F.log1p(nights.cast("double")).alias("log_nights"),
        F.dayofweek("check_in_date").cast("string").alias("checkin_weekday"),
        F.month("check_in_date").cast("string").alias("checkin_month"),
        stay_band(nights).alias("stay_band"),
        *[F.coalesce(F.col(c), F.lit("(missing)")).alias(c) for c in ("room_type", "property_city", "property_name")],
        is_cancelled("status").cast("double").alias("label"),
    )


def cancellation_pipeline() -> Pipeline:
    hasher = FeatureHasher(inputCols=["log_nights", *CATEGORICAL], outputCol="features", numFeatures=HASHED_FEATURES)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    return Pipeline(stages=[hasher, lr])


def train_cancellation_model(features: DataFrame, split_day: dt.date, model_path: str | None) -> PipelineModel:
    """Fit on bookings checking in before `split_day`; store the fitted pipeline and score with the stored copy.

    Without a path the fitted pipeline is used as is (nothing is stored).
    """
    train = features.where(F.col("check_in_date") < F.lit(split_day))
    model = cancellation_pipeline().fit(train)
    if model_path is None:
        return model
    model.write().overwrite().save(model_path)
    return PipelineModel.load(model_path)


def score_cancellations(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features.drop("label"))
    return scored.select("id", vector_to_array("probability")[1].alias("p_cancel"))


def cancellation_model(
    current: DataFrame, stg_rooms: DataFrame, stg_properties: DataFrame, model_path: str | None,
    split_day: dt.date = dt.date(2026, 1, 1),
) -> DataFrame:
    """Time-split training, stored model, scores for bookings checking in on or after `split_day`."""
    # Fitting reads the features several times, so they are stored.
    features = with_known_size(cancellation_features(current, stg_rooms, stg_properties))
    model = train_cancellation_model(features, split_day, model_path)
    return score_cancellations(model, features.where(F.col("check_in_date") >= F.lit(split_day)))


def occupancy_forecast(monthly: DataFrame, as_of: dt.date, horizon: int = 6) -> DataFrame:
    """Forecast each property name's rate for `horizon` months from `as_of`'s month.

    History is the months before as_of's month. The forecast blends the same
    month one year earlier (seasonality) with the mean of the last three
    history months (level), using whichever exist. Months without an available
    room, as after the end of a lease, get no forecast. Runs on the monthly
    mart, whose size is names x months.
    """
    first = F.trunc(F.lit(as_of), "month")
    history = monthly.where(F.col("month") < first).select(
        "property_name", "month", (F.col("occupied_room_days") / F.col("available_room_days")).alias("rate")
    )
    recent_w = Window.partitionBy("property_name").orderBy(F.desc("month"))
    recent = (
        history.withColumn("_k", F.row_number().over(recent_w))
        .where(F.col("_k") <= 3)
        .groupBy("property_name")
        .agg(F.avg("rate").alias("level"), F.max("month").alias("last_month"))
    )
    ahead = (F.col("month") >= first) & (F.col("month") < F.add_months(first, horizon)) & (F.col("available_room_days") > 0)
    targets = monthly.where(ahead).select("property_name", "month").join(recent, "property_name")
    seasonal = history.select(
        "property_name", F.add_months("month", 12).alias("month"), F.col("rate").alias("last_year")
    )
    joined = targets.join(seasonal, ["property_name", "month"], "left")
    forecast = F.when(F.col("last_year").isNull(), F.col("level")).otherwise(
        0.5 * F.col("last_year") + 0.5 * F.col("level")
    )
    return joined.select(
        "property_name",
        "month",
        F.round(F.least(F.greatest(forecast, F.lit(0.0)), F.lit(1.0)), 4).alias("forecast_rate"),
        F.when(F.col("last_year").isNull(), "level").otherwise("seasonal_level").alias("method"),
    )


def booking_anomaly_scores(stg_tenancies: DataFrame, stg_rooms: DataFrame, stg_properties: DataFrame) -> DataFrame:
    """Score every booking row for how unusual it looks; higher is more suspicious.

    Signals: dates missing, empty or inverted; stay length far from the room's
    and the tenant's typical length (robust z-scores from per-key aggregates);
    a room id that no room row carries; nights after the room's or property's
    deletion; an update long after check-out. Reasons list the signals fired.
    """
    t = stg_tenancies
    nights = F.datediff("check_out_date", "check_in_date").cast("double")
    base = t.withColumn("nights", nights)
    ok = F.col("nights") > 0
    room_stats = base.where(ok).groupBy("room_id").agg(
        F.avg(F.log1p("nights")).alias("room_mu"), F.stddev_pop(F.log1p("nights")).alias("room_sd"),
        F.count(F.lit(1)).alias("room_n"),
    )
    tenant_stats = base.where(ok & F.col("tenant_id").isNotNull()).groupBy("tenant_id").agg(
        F.avg(F.log1p("nights")).alias("tenant_mu"), F.stddev_pop(F.log1p("nights")).alias("tenant_sd"),
        F.count(F.lit(1)).alias("tenant_n"),
    )
    lc = room_lifecycle(stg_rooms, stg_properties).groupBy("room_id").agg(
        F.min(F.least("room_deleted_at", "property_deleted_at")).alias("cutoff"), F.lit(True).alias("known_room")
    )
    # Every join moves the bookings, so all that is known of a room is joined at once, and only its outcome goes on.
    rooms = base.join(room_stats.join(lc, "room_id", "full"), "room_id", "left")

    def z(mu, sd, n):
        return F.when(
            ok & (F.col(n) >= 5) & (F.col(sd) > 0), F.abs(F.log1p("nights") - F.col(mu)) / F.col(sd)
        ).otherwise(F.lit(0.0))

    signals = {
        "missing_date": F.col("check_in_date").isNull() | F.col("check_out_date").isNull(),
        "empty_stay": F.col("nights") == 0,
        "inverted_stay": F.col("nights") < 0,
        "unknown_room": F.col("room_id").isNotNull() & F.col("known_room").isNull(),
        "no_room_id": F.col("room_id").isNull(),
        "past_deletion": F.col("cutoff").isNotNull() & (F.col("check_out_date") > F.col("cutoff")),
        "late_update": F.datediff("updated_at", "check_out_date") > 365,
        "unusual_for_room": z("room_mu", "room_sd", "room_n") > 3,
    }
    outcome = [F.coalesce(c, F.lit(False)).alias(name) for name, c in signals.items()]
    room_z = z("room_mu", "room_sd", "room_n").alias("room_z")
    j = rooms.select("id", "room_id", "tenant_id", "nights", room_z, *outcome).join(tenant_stats, "tenant_id", "left")
    tenant_z = z("tenant_mu", "tenant_sd", "tenant_n")
    fired = {**{name: F.col(name) for name in signals}, "unusual_for_tenant": tenant_z > 3}
    weights = {
        "missing_date": 3.0, "empty_stay": 2.0, "inverted_stay": 3.0, "unknown_room": 2.0, "no_room_id": 2.0,
        "past_deletion": 1.0, "late_update": 1.0, "unusual_for_room": 1.0, "unusual_for_tenant": 1.0,
    }
    score = sum(c.cast("double") * weights[name] for name, c in fired.items())
    score = score + F.least("room_z", F.lit(6.0)) / 6 + F.least(tenant_z, F.lit(6.0)) / 6
    reasons = F.array(*[F.when(c, F.lit(name)) for name, c in fired.items()])
    return j.select(
        "id", "room_id", "tenant_id", F.round(score, 4).alias("anomaly_score"),
        F.filter(reasons, lambda x: x.isNotNull()).alias("reasons"),
    )


def tenant_features(current: DataFrame, stg_rooms: DataFrame, stg_properties: DataFrame) -> DataFrame:
    """Per tenant: stays, mean nights, stays per active year, distinct properties, cancellation share."""
    b = current.where(F.col("tenant_id").isNotNull() & F.col("check_in_date").isNotNull())
    nights = F.when(F.col("check_out_date") > F.col("check_in_date"), F.datediff("check_out_date", "check_in_date"))
    stays = b.groupBy("tenant_id").agg(
        F.countDistinct("id").alias("bookings"),
        F.avg(F.when(~is_cancelled("status"), nights)).alias("mean_nights"),
        F.avg(is_cancelled("status").cast("double")).alias("cancel_share"),
        F.min("check_in_date").alias("first"),
        F.max("check_in_date").alias("last"),
    )
    # A room may name several properties, which must not repeat its bookings.
    rooms = room_lifecycle(stg_rooms, stg_properties).select("room_id", "property_id").distinct()
    visited = b.select("tenant_id", "room_id").distinct().join(rooms, "room_id")
    agg = stays.join(visited.groupBy("tenant_id").agg(F.countDistinct("property_id").alias("properties")), "tenant_id", "left")
    years = F.greatest(F.datediff("last", "first") / 365.25, F.lit(1.0))
    return agg.select(
        "tenant_id",
        F.col("bookings").cast("long"),
        F.coalesce("mean_nights", F.lit(0.0)).alias("mean_nights"),
        (F.col("bookings") / years).alias("bookings_per_year"),
        F.coalesce("properties", F.lit(0)).cast("long").alias("properties"),
        "cancel_share",
    )


def tenant_segments(current, stg_rooms, stg_properties, k: int = 4, seed: int = 7) -> DataFrame:
    """Tenants grouped into k behaviour segments with distributed k-means on standardised features."""
    # Fitting reads the features many times, so they are stored.
    feats = with_known_size(tenant_features(current, stg_rooms, stg_properties))
    cols = ["bookings", "mean_nights", "bookings_per_year", "properties", "cancel_share"]
    logged = feats.select(
        "tenant_id", *cols, *[F.log1p(F.col(c).cast("double")).alias(f"_{c}") for c in cols]
    )
    assembler = VectorAssembler(inputCols=[f"_{c}" for c in cols], outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(logged)
    return model.transform(logged).select("tenant_id", F.col("segment").cast("long"), *cols)


def tenant_property_components(current: DataFrame, stg_rooms: DataFrame, stg_properties: DataFrame) -> DataFrame:
    """Connected groups of tenants and properties linked by live stays, one row per linked tenant.

    A tenant links to every property id of the booked room, exported or not. Edges are distinct pairs, so a tenant
    with many stays in a property contributes one. A component is named by its smallest tenant id.
    """
    b = live_bookings(current).where(F.col("tenant_id").isNotNull())
    rooms = room_lifecycle(stg_rooms, stg_properties).where(F.col("property_id").isNotNull())
    pairs = b.join(rooms.select("room_id", "property_id").distinct(), "room_id").select("tenant_id", "property_id").distinct()
    pairs = with_known_size(pairs)
    # Linking each tenant's first property to the others connects the same groups, and there are few properties.
    first = pairs.groupBy("tenant_id").agg(F.min("property_id").alias("first"))
    edges = pairs.join(first, "tenant_id").select(F.col("first").alias("src"), F.col("property_id").alias("dst"))
    labels = connected_components(edges)
    tenants = first.join(labels, F.col("first") == F.col("node")).select("tenant_id", "label")
    groups = tenants.groupBy("label").agg(F.min("tenant_id").alias("component"), F.count("*").alias("component_tenants"))
    groups = with_known_size(groups.join(labels.groupBy("label").agg(F.count("*").alias("component_properties")), "label"))
    return tenants.join(groups, "label").select("tenant_id", "component", "component_tenants", "component_properties")
