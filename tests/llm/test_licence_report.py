from collections import Counter

import regex

from tests.llm.conftest import documents
from tickwright.llm import licence_report


def brute_force(rows, notices):
    def terms(text):
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        return regex.findall(r"[\p{L}\p{Nd}]+", lower)

    n_documents, n_words = Counter(), Counter()
    for source, text in rows:
        own = terms(text)
        found = [name for name, notice in sorted(notices.items())
                 if any(own[i:i + len(terms(notice))] == terms(notice) for i in range(len(own)))]
        key = source, " AND ".join(found) or "none"
        n_documents[key] += 1
        n_words[key] += len(regex.findall(r"\P{White_Space}+", text or ""))
    return {key: (n_documents[key], n_words[key]) for key in n_documents}


def test_matches_brute_force(spark, odd_rows, no_documents):
    rows = [("a", "Under the MIT\nlicense. All rights-reserved"), ("a", "permit license"), ("b", "mit licenses"), (None, "MIT License"),
            ("b", "APACHE LICENSE\n  version 2 0"), ("b", "Apache License, Version 2.01"), ("b", "  two words "),
            ("b", "GNU General Public License (version 3) or CC BY-NC 4.0"), ("b", "éMIT License"), (None, None), ("b", "MIT License" * 3)]
    rows += [(source, text) for _, text, _, source in odd_rows]
    docs = documents(spark, [(i, text, None, source) for i, (source, text) in enumerate(rows)])
    got = licence_report.words_per_licence(docs, licence_report.NOTICES).collect()
    assert {(r.source, r.licence): (r.documents, r.words) for r in got} == brute_force(rows, licence_report.NOTICES)
    assert licence_report.words_per_licence(no_documents, licence_report.NOTICES).count() == 0
