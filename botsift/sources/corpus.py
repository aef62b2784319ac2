"""Training and scoring inputs, backed by flat tables, a snapshot or bundles."""

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from botsift.functions.parsing import as_integer
from botsift.operators.labels import (
    labels_from_records,
    labels_from_table,
    of_speakers,
    usable_labels,
)
from botsift.operators.messages import normalize, filter_by_dataset
from botsift.schemas import SPEAKER_KEYS
from botsift.session import union_all
from botsift.settings import Consensus
from botsift.sources.datasets import dataset_from_path, filter_by_table
from botsift.sources.dialog_json import with_message_columns
from botsift.sources.tables import ParquetTableStore, read_table


class Corpus(ABC):
    """Messages, labels and scoring requests that are joined on the speaker ``keys``."""

    # Extra key columns, if any, that disambiguate dialogs with the same id.
    origin: tuple[str, ...] = ()

    @property
    def keys(self) -> tuple[str, ...]:
        """The key columns that identify a speaker."""
        return (*self.origin, *SPEAKER_KEYS)

    @abstractmethod
    def messages(self, dataset: str) -> DataFrame:
        """Return the normalized messages of the ``train`` or ``test`` dialogs."""

    @abstractmethod
    def labels(self, consensus: Consensus = Consensus()) -> DataFrame:
        """Return the valid labels that meet the consensus thresholds."""

    @abstractmethod
    def requests(self) -> DataFrame:
        """Return the test participants to score, each with an ``id``."""

    def examples(self, consensus: Consensus = Consensus()) -> DataFrame:
        """Return the training examples without text: usable labels of participants with messages."""
        return of_speakers(self.labels(consensus), self.messages("train"), self.keys)

    def fingerprint(self) -> str:
        """Return a checksum of all training inputs, independent of file layout and row order."""
        no_thresholds = Consensus(min_votes=-(2**31), min_agreement=-math.inf)
        tables = self.messages("train"), self.labels(no_thresholds)
        hashes = union_all(
            df.select(xxhash64(*df.columns).alias("hash")) for df in tables
        )
        return str(hashes.agg(F.sum(col("hash").cast("decimal(38)"))).first()[0])


@dataclass(frozen=True)
class TableCorpus(Corpus):
    """A corpus backed by the flat tables in a data directory."""

    spark: SparkSession
    data: str

    def messages(self, dataset: str) -> DataFrame:
        return normalize(
            filter_by_dataset(
                read_table(self.spark, self.data, "dialog_messages"), dataset
            )
        )

    def labels(self, consensus: Consensus = Consensus()) -> DataFrame:
        return usable_labels(
            read_table(self.spark, self.data, "train_labels"), consensus
        )

    def requests(self) -> DataFrame:
        return read_table(self.spark, self.data, "score_requests")


@dataclass(frozen=True)
class SnapshotCorpus(Corpus):
    """A corpus backed by a snapshot's five tables. Dialog ids are scoped to their source dataset.

    If there is no ``pos`` column, messages are ordered by their ``message`` number.
    """

    snapshot: ParquetTableStore
    origin = ("path",)

    def table(self, name: str, *required_columns: str) -> DataFrame:
        """Read a table, setting ``path`` to its dataset and missing required columns to null."""
        df = self.snapshot.read(name)
        missing_columns = set(map(str.lower, ("path", *required_columns))) - set(
            map(str.lower, df.columns)
        )
        df = df.select(
            "*", *(lit(None).cast("string").alias(column) for column in missing_columns)
        )
        return df.withColumn("path", coalesce(dataset_from_path(col("path")), lit("")))

    def messages(self, dataset: str) -> DataFrame:
        df = self.table(dataset, *SPEAKER_KEYS, "text", "message")
        pos = as_integer(col("pos" if "pos" in df.columns else "message"), "bigint")
        return normalize(df.select(*self.keys, "text", pos.alias("pos")))

    def labels(self, consensus: Consensus = Consensus()) -> DataFrame:
        labels = labels_from_table(self.table("ytrain"), consensus, self.origin)
        return usable_labels(labels, consensus)

    def requests(self) -> DataFrame:
        participant_index = as_integer(col("participant_index")).alias(
            "participant_index"
        )
        df = self.table("ytest", "ID", *SPEAKER_KEYS)
        return df.select("path", col("ID").alias("id"), "dialog_id", participant_index)


@dataclass(frozen=True)
class BundleCorpus(Corpus):
    """A corpus backed by bundle records. Dialog ids are scoped to their bundle."""

    records: DataFrame
    origin = ("path",)

    def messages(self, dataset: str) -> DataFrame:
        df = with_message_columns(filter_by_table(self.records, dataset))
        return normalize(df.select(*self.keys, "pos", "text"))

    def labels(self, consensus: Consensus = Consensus()) -> DataFrame:
        records = filter_by_table(self.records, "ytrain").select("path", "fields")
        return usable_labels(labels_from_records(records, consensus), consensus)

    def requests(self) -> DataFrame:
        fields = col("fields")
        return filter_by_table(self.records, "ytest").select(
            "path",
            fields["ID"].alias("id"),
            fields["dialog_id"].alias("dialog_id"),
            as_integer(fields["participant_index"]).alias("participant_index"),
        )
