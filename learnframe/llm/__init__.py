"""Operators that turn web pages and raw documents into training data for language models."""

from learnframe.llm.clustering import Centroids, Clustering, Grid, cluster_vectors
from learnframe.llm.curriculum import Curriculum, plan_curriculum
from learnframe.llm.decontamination import (
    MatchRule,
    drop_contaminated,
    find_contamination,
)
from learnframe.llm.extraction import BlockLabeller, extract_main_text
from learnframe.llm.filter_audit import ExactCopies, FilterAudit, TextRule
from learnframe.llm.jaccard import drop_near_duplicates, jaccard_components
from learnframe.llm.neighbours import Hashing, NeighbourIndex
from learnframe.llm.packing import (
    SequenceLimits,
    cut_into_pieces,
    pack_documents,
    place_pieces,
)
from learnframe.llm.quality import CompressionClassifier
from learnframe.llm.sharding import assign_shards, assign_slots, shard_moves
from learnframe.llm.substrings import remove_repeated_substrings
from learnframe.llm.tokens import Tokenizer, TokenLedger, count_tokens
from learnframe.llm.warc import ArchiveLayout, WebArchive

__all__ = [
    "ArchiveLayout",
    "BlockLabeller",
    "Centroids",
    "Clustering",
    "CompressionClassifier",
    "Curriculum",
    "ExactCopies",
    "FilterAudit",
    "Grid",
    "Hashing",
    "MatchRule",
    "NeighbourIndex",
    "SequenceLimits",
    "TextRule",
    "TokenLedger",
    "Tokenizer",
    "WebArchive",
    "assign_shards",
    "assign_slots",
    "cluster_vectors",
    "count_tokens",
    "cut_into_pieces",
    "drop_contaminated",
    "drop_near_duplicates",
    "extract_main_text",
    "find_contamination",
    "jaccard_components",
    "pack_documents",
    "place_pieces",
    "plan_curriculum",
    "remove_repeated_substrings",
    "shard_moves",
]
