"""A matrix factorization model stored as two factor tables, either trained here or deployed from elsewhere."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shoplore.functions.vectors import dot, is_valid_vector
from shoplore.operators.top_items import ItemRanker, explode_recommendations
from shoplore.runtime import run_concurrently
from shoplore.sources import schemas

RANK = 10
LIST_LENGTH = 10


@dataclass(frozen=True)
class FactorModel:
    """User and product factor vectors of length `rank`, whose dot product predicts a user's interest in a product.

    `persons` has `user_int`, `customer_unique_id` and `features`; `products` has `item_int`, `product_id` and
    `features`. The mappings between IDs and the model's integer indices are therefore stored with the vectors.
    """

    persons: DataFrame
    products: DataFrame
    rank: int = RANK

    @classmethod
    def checked(
        cls, persons: DataFrame, products: DataFrame, rank: int = RANK
    ) -> "FactorModel":
        """Build a model, keeping only vectors with exactly `rank` finite values."""
        is_valid = is_valid_vector("features", rank)
        return cls(persons.filter(is_valid), products.filter(is_valid), rank)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "FactorModel":
        """Load the model that `save` wrote to `model_dir`."""
        persons = spark.read.schema(schemas.PERSON_FACTORS_SCHEMA).parquet(
            f"{model_dir}/persons"
        )
        products = spark.read.schema(schemas.PRODUCT_FACTORS_SCHEMA).parquet(
            f"{model_dir}/products"
        )
        first_product = products.first()
        return cls(
            persons, products, len(first_product.features) if first_product else RANK
        )

    def save(self, model_dir: str) -> None:
        """Write both factor tables as Parquet under `model_dir`."""
        outputs = {
            f"{model_dir}/persons": self.persons,
            f"{model_dir}/products": self.products,
        }
        run_concurrently(
            self.persons.sparkSession,
            lambda path: outputs[path].write.parquet(path, "overwrite"),
            outputs,
        )

    @cached_property
    def ranker(self) -> ItemRanker:
        """The item ranker, cached so that product factors are loaded once for all top-k searches."""
        return ItemRanker(self.products)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add `prediction` (null if either vector is missing) and `is_known_person` to user-product pairs."""
        return (
            pairs.join(
                self.persons.selectExpr("customer_unique_id", "features AS taste"),
                "customer_unique_id",
                "left",
            )
            .join(
                self.products.selectExpr("product_id", "features AS traits"),
                "product_id",
                "left",
            )
            .withColumn("prediction", dot("taste", "traits", self.rank))
            .selectExpr(
                *pairs.columns, "prediction", "taste IS NOT NULL AS is_known_person"
            )
        )

    def recommend(
        self,
        k: int = LIST_LENGTH,
        *,
        among: DataFrame | None = None,
        slack: float = 0.0,
    ) -> DataFrame:
        """Return the top `k` products for all users, or only those in `among`. Ties go to the lower `item_int`.

        A positive `slack` makes the search approximate: fewer products are scored, and each recommendation has at
        least 1 - `slack` times the optimal score.
        """
        users = (
            self.persons
            if among is None
            else self.persons.join(among, "customer_unique_id", "left_semi")
        )
        top_k = explode_recommendations(
            self.ranker.best(
                users.select("customer_unique_id", "features"), k, slack=slack
            )
        )
        return self.with_product_ids(top_k).select(
            "customer_unique_id", "rec_rank", "product_id", "prediction"
        )

    def with_product_ids(self, df: DataFrame) -> DataFrame:
        """Add the `product_id` of each `item_int`."""
        return df.join(self.products.select("item_int", "product_id"), "item_int")
