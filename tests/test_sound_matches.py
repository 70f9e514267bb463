"""City spellings that sound alike, against a plain version of the code."""

from __future__ import annotations

import random
from itertools import combinations

from starforge.plans.geography import city_sound_matches

DIGITS = {c: d for d, letters in {"1": "bfpv", "2": "cgjkqsxz", "3": "dt", "4": "l", "5": "mn", "6": "r"}.items() for c in letters}


def code(word):
    if not "a" <= word[:1] <= "z":
        return word
    out, last = word[0], DIGITS.get(word[0])
    for c in word[1:]:
        if c in "hw":
            continue
        if DIGITS.get(c) and DIGITS.get(c) != last:
            out += DIGITS[c]
        last = DIGITS.get(c)
    return (out + "000")[:4]


def test_sound_matches(spark):
    # Made-up city keys, many of them built to sound alike.
    rnd = random.Random(5)
    keys = {("SP", k) for k in ("sao paulo", "sau paullo", "ashcraft", "asicroft", "tymczak", "2 irmaos", "2 ermaus", "3 irmaos", "", "pfister")}
    keys |= {(rnd.choice(["SP", "RJ", None]), " ".join("".join(rnd.choice("abcdhwmnstx1") for _ in range(rnd.randrange(1, 5)))
                                                       for _ in range(rnd.randrange(1, 3)))) for _ in range(600)}
    sounds = {}
    for state, key in keys:
        if state is not None:
            sounds.setdefault((state, tuple(map(code, key.split(" ")))), []).append(key)
    want = {(state, a, b) for (state, _), own in sounds.items() for a, b in combinations(sorted(own), 2)}
    got = [tuple(r)[:3] for r in city_sound_matches(spark.createDataFrame(sorted(keys, key=str), "state string, city_key string")).collect()]
    assert len(got) == len(set(got)) and set(got) == want and want
