"""A full cache of words makes room without forgetting the common ones."""

from __future__ import annotations

from kestrel.llm import tokens


def test_full_cache_keeps_words_met_first(monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_WORDS", 8)
    encoder = tokens.Encoder(tokens.tokenizer_file())
    (first,) = encoder.encode(["one two"])
    for n in range(20):  # made up words, each text a batch of its own
        list(encoder.encode([f"rare{n} odd{n}"]))
    assert {"one", " two"} <= set(encoder.known)
    assert len(encoder.known) <= 8
    assert list(encoder.encode(["one two"])) == [first]
