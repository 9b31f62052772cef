import math
from collections import Counter

import numpy as np
import pyarrow as pa

from chartloom.llm.arrays import TokenizedTexts, to_list_array
from chartloom.llm.exchange import DocumentBlocks, ShardMessages, BlockKeyIndex
from tests.llm.samples import make_documents_df, generate_text, split_words

ROWS = [(n, f"everywhere {generate_text(n, 30)}") for n in range(100)]


def test_word_counts_are_correct_and_relays_limit_hot_key_fan_in(spark, either_route):
    def build_request(documents):
        return TokenizedTexts(documents["text"]).hashes()[0], 1

    def read_reply(documents, reply):
        words = TokenizedTexts(documents["text"])
        counts = BlockKeyIndex(words.hashes()[0]).spread(reply)
        return pa.table(
            {
                "doc_id": documents["doc_id"],
                "counts": to_list_array(counts, words.offsets),
            }
        )

    blocks = DocumentBlocks(
        make_documents_df(spark, ROWS).select("doc_id", "text"), block_bytes=200
    )
    messages = blocks.ask(build_request, np.add)
    result_df = blocks.map(
        read_reply, "doc_id BIGINT, counts ARRAY<BIGINT>", messages.merged()
    )
    counts = Counter(word for _, text in ROWS for word in split_words(text))
    expected = {
        doc_id: [counts[word] for word in split_words(text)] for doc_id, text in ROWS
    }
    assert dict(result_df.drop("block").collect()) == expected
    assert sorted(row.value for row in messages.totals().collect()) == sorted(
        counts.values()
    )

    senders_per_shard = Counter(
        row.shard for row in ShardMessages.merged(messages).collect()
    )
    if either_route == "direct":
        assert max(senders_per_shard.values()) == len(ROWS)
    else:
        assert max(senders_per_shard.values()) <= math.isqrt(len(ROWS)) + 1
