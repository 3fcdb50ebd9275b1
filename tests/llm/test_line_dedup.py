"""Repeated passages against a plain pass over all documents in order."""

from __future__ import annotations

from matchscope.llm.line_dedup import remove_repeated_passages


def brute_force(rows, window=3):
    first, out = {}, {}
    distinct = sorted({(r["doc_id"] is not None, r["doc_id"] or 0, r["text"]) for r in rows if r["text"] is not None})
    for key in distinct:
        lines = key[2].split("\n")
        gone = set()
        for at in range(len(lines) - window + 1):
            if first.setdefault(tuple(lines[at : at + window]), (key, at)) != (key, at):
                gone |= set(range(at, at + window))
        out[key] = "\n".join(x for i, x in enumerate(lines) if i not in gone), len(gone)
    return out


def test_same_as_brute_force(odd_docs):
    given = odd_docs.collect()
    want = brute_force(given)
    rows = remove_repeated_passages(odd_docs).collect()
    assert len(rows) == len(given)
    got = sorted((str(r["doc_id"]), r["text"] or "", r["n_removed"]) for r in rows if r["text"] is not None)
    expected = sorted(
        (str(r["doc_id"]), *want[(r["doc_id"] is not None, r["doc_id"] or 0, r["text"])])
        for r in given if r["text"] is not None
    )
    assert got == expected
    assert sum(r["n_removed"] for r in rows) > 10


def test_no_documents(no_docs):
    assert remove_repeated_passages(no_docs).count() == 0
