"""Chat formatting: an exact round trip; the turns here are made up for the test."""

import hashlib
import random

from rakecast.llm.chat import conversation_digests, format_conversations

PIECES = ["<|im_end|>", "<|im_start|>", "<|im_next|>", "\\", "<\\|", "<", "[INST]", "</s>", "<<SYS>>", "é😀", "\n", " ", "ok", "|", "[\\/INST]", "<\\\\|im_sep|>"]


def test_every_text_can_be_read_back(spark):
    rng = random.Random(3)
    text = lambda: "".join(rng.choice(PIECES) for _ in range(rng.randrange(8)))
    rows = [(c, t, rng.choice(["user", "assistant", "system", text()]), rng.choice([text(), None, ""])) for c in range(150) for t in range(rng.randrange(1, 9))]
    rows += [(None, 1, None, "x"), (None, None, "assistant", "\\"), (7, 3, "assistant", "again"), (7, 3, "assistant", "again")]
    shuffled = rng.sample(rows, len(rows))
    formatted = format_conversations(spark.createDataFrame(shuffled, "conv_id long, turn int, role string, text string"))
    got = {r.conv_id: r for r in conversation_digests(formatted).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for c in {r[0] for r in rows}:
        turns = sorted(((-1 if t is None else t, role or "", x or "") for i, t, role, x in rows if i == c), key=lambda t: (t[0], t[1].encode(), t[2].encode()))
        learned = "".join(x for _, role, x in turns if role == "assistant")
        assert (got[c].n_turns, got[c].turns_sha256) == (len(turns), sha("".join(f"{role}\n{x}\n" for _, role, x in turns)))
        assert (got[c].loss_chars, got[c].loss_sha256) == (len(learned), sha(learned))
    assert formatted.limit(0).count() == 0


def test_neighbouring_turns_of_a_role_share_a_block(spark):
    rows = [(1, 0, "user", "a"), (1, 1, "user", "[INST]"), (1, 2, "assistant", "b")]
    got = format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).first()
    assert got.formatted == "<|im_start|>user<|im_sep|>a<|im_next|>[\\INST]<|im_end|><|im_start|>assistant<|im_sep|>b<|im_end|>"
