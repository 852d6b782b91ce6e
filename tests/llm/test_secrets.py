"""Random strings without digits, and identifiers that only look like them. All keys here are made up for the tests."""

from __future__ import annotations

from deskflow.llm import secrets


def test_keys_of_letters_are_found_and_identifiers_are_not(make):
    keys = ["qWxRtZbNvKpLsJhGfDcM", "kTzQvBnXwRpLmHsGdJfC/YtW", "QWRTzbnvkplsjhgfdcmXYK12"]
    names = ["getElementsByTagNameHelper", "AbstractSingletonProxyFactoryBean", "getUserIdFromSQLQuery", "Some-Article-Title-Page-2023", "aB" * 300]
    rows = secrets.find_secrets(make([f"key {k}" for k in keys] + names)).orderBy("doc_id").collect()
    assert [[(s.kind, s.start, s.end) for s in r.secrets] for r in rows] == [[("random", 4, 4 + len(k))] for k in keys] + [[]] * len(names)
