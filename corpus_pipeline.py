"""Prepare a training corpus: filter, deduplicate, mix and pack documents, stage by stage.

Each stage takes (spark, docs, base_dir) and works on all that the stage before
it kept. Stages are written as Parquet and read again, so a lost executor never
takes a run back further than its current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlens.llm.line_dedup import remove_repeated_lines
from matchlens.llm.packing import pack_corpus
from matchlens.llm.shared import stored
from matchlens.llm.simhash_dedup import drop_near_duplicates
from matchlens.llm.source_mixing import mix_sources
from matchlens.llm.toxicity import reject_toxic
from matchlens.sources.tables import read_table

STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", remove_repeated_lines),
    ("simhash near-dedup", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_corpus),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed sequences' pieces."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
