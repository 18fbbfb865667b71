"""JSON persistence for models with few parameters."""

import json
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import SparkSession

from cartflow import folders


@dataclass(frozen=True)
class SavedModel:
    """Base class for models whose fields serialize to one small JSON file."""

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the model from ``path``."""
        return cls(**json.loads(folders.read_text_file(spark, path)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new file."""
        folders.write_text_atomic(spark, path, json.dumps(asdict(self)))
