"""The inference output as three DataFrames.

``files``: one row per listed path (``path``, ``size_bytes``, ``modified_at``).
``metadata``: one row per metadata row (``file_name`` base name, ``row_pos``,
``image_path`` and any carried columns such as ``caption`` and ``url``).
``vectors``: one row per vector (``file_name`` base name, ``row_pos``,
``embedding``).
``vector_files`` (optional): one row per vector file (``file_name``,
``n_rows``, ``dim``) read from file headers; when present, pairs are validated
from it and the metadata alone, without scanning the vectors.

Every operator works on this shape, whether it came from real folders (the
``.npy`` source and the Parquet reader) or from tables that already describe
them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shardalign.tables import read_table


@dataclass(frozen=True)
class InferenceOutput:
    files: DataFrame
    metadata: DataFrame
    vectors: DataFrame
    embeddings_dir: str = "img_emb"
    metadata_dir: str = "metadata"
    vector_files: DataFrame | None = None

    def listed(self) -> DataFrame:
        """The data files of the listing, tagged with folder and shard number.

        Evaluated once and kept as a written table (one row per file).
        """
        from shardalign.operators.pairs import data_files
        from shardalign.session import written_table

        return written_table(data_files(self.files, self.embeddings_dir, self.metadata_dir))

    @classmethod
    def from_tables(cls, spark: SparkSession, folder: str) -> "InferenceOutput":
        """Read ``emb_files``, ``emb_metadata`` and ``emb_vectors`` from a table folder."""
        return cls(
            files=read_table(spark, folder, "emb_files"),
            metadata=read_table(spark, folder, "emb_metadata"),
            vectors=read_table(spark, folder, "emb_vectors"),
        )

    @classmethod
    def from_folders(cls, spark: SparkSession, embeddings_folder: str, metadata_folder: str) -> "InferenceOutput":
        """Read a real inference output: ``img_emb/*.npy`` and ``metadata/*.parquet``."""
        from shardalign.sources.inference_output import read_inference_output

        return read_inference_output(spark, embeddings_folder, metadata_folder)
