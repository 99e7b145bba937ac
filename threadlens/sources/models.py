"""Saving and loading fitted cluster models."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from threadlens.config import LanguageAxis
from threadlens.operators.centres import AnyCentres, Centres
from threadlens.sources.versions import VersionedDocument, VersionedTable


def centres_to_json(centres: Centres) -> list[dict]:
    """Convert centres to JSON-serialisable records."""
    return [
        {"cluster_id": key, "place": list(coords)} for key, coords in centres.items()
    ]


def centres_from_json(records: list[dict]) -> Centres:
    """Deserialise centres from the records produced by ``centres_to_json``."""
    return {record["cluster_id"]: tuple(record["place"]) for record in records}


@dataclass(frozen=True)
class ClusterModel:
    """Fitted centres and the language axis that defines their coordinate space."""

    centres: AnyCentres
    axis: LanguageAxis

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new version under ``path``, retaining earlier versions."""
        document = {"languages": self.axis.languages, "spread": self.axis.spread}
        if isinstance(self.centres, DataFrame):
            centre_table = VersionedTable(spark, f"{path}/centres")
            document["centre_table"] = centre_table.next_number()
            centre_table.write(self.centres, document["centre_table"])
        else:
            document["centres"] = centres_to_json(self.centres)
        VersionedDocument(spark, path).write(document)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, before: int | None = None
    ) -> "ClusterModel":
        """Load the latest model under ``path``, limited to versions below ``before`` if given."""
        document = VersionedDocument(spark, path).read(before)
        axis = LanguageAxis(tuple(document["languages"]), document["spread"])
        if "centre_table" in document:
            centre_table = VersionedTable(spark, f"{path}/centres")
            return cls(centre_table.read(before=document["centre_table"] + 1), axis)
        return cls(centres_from_json(document["centres"]), axis)
