"""Literals that reach a sensitive name, in the syntaxes of source code and configuration."""

import random
import time

import pytest

from studypay.llm.secret_scan import scan

# All credentials here are made up for the test.
FOUND = [
    ('db_pwd = "q8Zr71kLmv0"', ["q8Zr71kLmv0"]),
    ('db_pwd = """q8Zr71kLmv0"""', ["q8Zr71kLmv0"]),
    ("db_pwd = r'''q8Zr\n71kLmv0xW'''", []),
    ('db_pwd = "q8Zr" + "71kLmv0"', ["q8Zr", "71kLmv0"]),
    ('db_pwd = (\n    "q8Zr"\n    "71kLmv0"\n)', ["q8Zr", "71kLmv0"]),
    ('db_pwd = \\\n    "q8Zr71kLmv0"', ["q8Zr71kLmv0"]),
    ('db_pwd =\n    "q8Zr71kLmv0"', ["q8Zr71kLmv0"]),
    ('const dbPwd: string = "q8Zr71kLmv0";', ["q8Zr71kLmv0"]),
    ('settings["db_pwd"] = "q8Zr71kLmv0"', ["q8Zr71kLmv0"]),
    ('{"db_pwd": "q8Zr71kLmv0", "host": "a1b2c3d4e5"}', ["q8Zr71kLmv0"]),
    ("DB_PWD=q8Zr71kLmv0\nHOST=a1b2c3d4e5", ["q8Zr71kLmv0"]),
    ("db:\n  pwd: q8Zr71kLmv0\n  host: a1b2c3d4e5", ["q8Zr71kLmv0"]),
    ("K=q8Zr71kLmv0\nexport DB_PWD=${K}", ["q8Zr71kLmv0"]),
    ('db_pwd = K\nK = L\nL = "q8Zr71kLmv0"', ["q8Zr71kLmv0"]),
    ('A = "q8Zr"\nB = "71kLmv0"\ndb_pwd = A + B', ["q8Zr", "71kLmv0"]),
    ('K = "a1b2c3d4e5"\nK = "q8Zr71kLmv0"\ndb_pwd = K\nK = "f6g7h8i9j0"', ["q8Zr71kLmv0"]),
    ("private_key: |\n  -----BEGIN KEY-----\n  " + "q8Zr71kLmv0x" * 4 + "\nhost: a", ["  -----BEGIN KEY-----\n  " + "q8Zr71kLmv0x" * 4]),
]
CODE = [
    "db_pwd = read_setting('q8Zr71kLmv0')", "auth = request.headers", "auth = headers['x-auth-17b']", "pwd = K\nK = pwd", "auth: see chapter 4",
    'auth = {"user": "q8Zr71kLmv0"}', 'if db_pwd == "q8Zr71kLmv0": pass', 'db_pwd = "say the words"', "pwd = a+b-total", "pwd =", 'pwd = "',
    "passphrase = sha256_hash", 'credentials:\n  "user": "q8Zr71kLmv0"',
]


@pytest.mark.parametrize(("text", "want"), FOUND)
def test_literals_are_found(text, want):
    assert [text[s:e] for kind, s, e, _ in scan(text) if kind == "literal"] == want


@pytest.mark.parametrize("text", CODE)
def test_code_is_not_a_literal(text):
    assert scan(text) == []


def test_long_texts_take_time_in_proportion():
    rng = random.Random(4)
    pieces = ["pwd=", "a = ", ": |\n ", '"', "'''", '"""', "(", "\n", "x1", " ", "\\", "+", "auth: |\n  b: |\n   "]
    texts = ["".join(rng.choices(pieces, k=40_000)), "".join(f"pwd{i} = pwd{i + 1}\n" for i in range(30_000)), " a_pwd: |\n" * 20_000, 'pwd="a" + ' * 20_000]
    for text in texts:
        started = time.process_time()
        scan(text)
        assert time.process_time() - started < 20
