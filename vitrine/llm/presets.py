"""Data mix and sequence format presets shared by the built-in queries and the corpus pipeline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.mixing import MixPlan, plan_mix
from vitrine.llm.packing import pack_pieces
from vitrine.llm.tokenizing import tokenize_pieces, tokenizer_path

SOURCE_WEIGHTS = (5, 2, 1)

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix the size of `docs`, with source weights cycling 5, 2, 1 and at most 3 repeats."""
    return plan_mix(docs, SOURCE_WEIGHTS, share=1.0, max_repeats=3)


def pack_documents(docs: DataFrame, *, with_ids: bool = False) -> DataFrame:
    """Tokenize and pack documents, returning each piece's position and token id checksum.

    Set `with_ids` to also include the token ids.
    """
    pieces = tokenize_pieces(
        docs, tokenizer_path(TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids"))
    if not with_ids:
        return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)
    return pack_pieces(pieces, SEQUENCE_TOKENS).selectExpr("* EXCEPT (ids)", "ids")
