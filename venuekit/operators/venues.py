"""Venue-level analytics: transitive sighting clusters and category imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .components import connected_components


def _memberships(rows: DataFrame) -> DataFrame:
    """(row_no, hub) pairs: a hub is a name together with one shared attribute value.

    A NULL name or value links nothing (NULL never equals NULL here).
    """
    named = F.col("restaurant_name").isNotNull()
    hubs = F.array(
        *[
            F.when(named & F.col(c).isNotNull(), F.struct(F.col("restaurant_name").alias("n"), F.lit(kind).alias("k"), F.col(c).alias("v")))
            for kind, c in (("a", "cleaned_address"), ("c", "city"), ("z", "zip"))
        ]
    )
    return rows.select("row_no", F.explode(F.filter(hubs, lambda h: h.isNotNull())).alias("hub"))


def sighting_clusters(rows: DataFrame) -> DataFrame:
    """Connected components of sightings linked by equal name plus a shared address, city or zip.

    Each row is linked to the first row of each of its hubs, which ties a hub together with one
    link per row. The first rows are partial aggregates and skewed hubs are split by adaptive
    execution, so a chain present in a third of all rows is never gathered in one task.
    """
    members = materialize(_memberships(rows), "hubs")
    first = members.groupBy("hub").agg(F.min("row_no").alias("first_row"))
    components = connected_components(members.join(first, "hub").select("row_no", "first_row"))
    labels = rows.join(components.withColumnRenamed("node", "row_no"), "row_no", "left").select(
        "row_no", F.coalesce("component", "row_no").alias("label")
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select("row_no", F.col("label").alias("cluster_id"), "cluster_size")


def _words(c, prefix: str):
    """Lower-case words of a text column, tagged with the field they came from."""
    words = F.filter(F.split(F.lower(F.coalesce(c, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.concat(F.lit(prefix), w))


def category_model(train: DataFrame, num_features: int = 1 << 14, reg: float = 0.05):
    """Multinomial logistic regression over hashed words of the name and of the description.

    Name and description words are hashed as separate features, so the model can trust the name
    (which often says what is served) more than the free-text description.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import HashingTF, StringIndexer

    return Pipeline(stages=[
        StringIndexer(inputCol="restaurant_category", outputCol="label", handleInvalid="keep"),
        HashingTF(inputCol="_words", outputCol="features", numFeatures=num_features),
        LogisticRegression(maxIter=100, regParam=reg, family="multinomial"),
    ]).fit(train)


def _with_text(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "_words", F.concat(_words(F.col("restaurant_name"), "n:"), _words(F.col("restaurant_description"), "d:"))
    )


def predict_categories(model, rows: DataFrame) -> DataFrame:
    """Add predicted_category, always one of the categories the model was trained on."""
    from pyspark.ml.feature import IndexToString

    names = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=model.stages[0].labels)
    scored = model.transform(_with_text(rows).withColumn("restaurant_category", F.lit(None).cast("string")))
    return names.transform(scored)


def impute_category(store: DataFrame) -> DataFrame:
    """Predict a category for stored venues without one, from venues that have one."""
    train = _with_text(store.filter(F.col("restaurant_category").isNotNull()))
    model = category_model(train)
    missing = store.filter(F.col("restaurant_category").isNull())
    return predict_categories(model, missing).select("id", "predicted_category")


def holdout_accuracy(store: DataFrame, fraction: float = 0.2, seed: int = 7) -> tuple[float, float]:
    """Accuracy on a held-out share of the labelled venues, and the majority category's share."""
    labelled = store.filter(F.col("restaurant_category").isNotNull())
    held = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1000)) < int(fraction * 1000)
    train, test = labelled.filter(~held), labelled.filter(held)
    model = category_model(_with_text(train))
    scored = predict_categories(model, test.withColumn("_truth", F.col("restaurant_category")))
    acc = scored.agg(F.avg((F.col("predicted_category") == F.col("_truth")).cast("double"))).first()[0]
    top = test.groupBy("restaurant_category").count().agg(F.max("count")).first()[0]
    return float(acc or 0.0), float(top) / max(test.count(), 1)
