"""Labelled findings to train a secret scanner on, as no corpus says which of its strings are secrets.

All credentials here are made up: random characters in the forms that real ones
take, within the phrases and settings that people leave them in.
"""

from __future__ import annotations

import random
import string

LETTERS_DIGITS = string.ascii_letters + string.digits
ALPHABETS = (LETTERS_DIGITS, LETTERS_DIGITS, LETTERS_DIGITS + "+/", LETTERS_DIGITS + "-_",
             string.ascii_lowercase + string.digits, string.ascii_uppercase + string.digits)

# {} is the credential.
PLACES = (
    "Authorization: Bearer {}", "curl -H 'X-Auth: {}' https://example.com", "export SIGNING_KEY={}", "the key is {} ok",
    "please log in with {} today", "AccountKey={};", "postgres://app:{}@db.example.com/main", "private_key: {}",
    "https://hooks.example.com/services/{}", "https://example.com/feed?auth={}", "sk_live_{}", "pat_{} ", "credential {}",
    "\"client\": \"{}\",", "ssh-rsa {} me@example.com", "{}", "({})", "use {} for the account", "DB_PASS={}", "pwd {}")

# Strings of the same characters that are no secrets; # is a digit.
HARMLESS = (
    "https://www.example.com/news/20##/0#/##/a-long-walk-in-the-hills.html", "jo.smith##@mail.example.com", "20##-0#-1#T1#:##:##",
    "report_final_v#.pdf", "state-of-the-art", "+49-30-####-####", "internationalisation", "/usr/local/lib/python3.1#/site-packages",
    "getElementByIdentifier", "ISBN:978-#-##-######-#", "http://example.org/?page=##&sort=asc", "src/main/java/Parser.java:###",
    "MAX_CONNECTIONS=###", "1#:##-1#:##", "================", "order-20##-######", "doi:10.####/example.20##.##", "......................")


def labelled(n: int, seed: int = 11) -> list[tuple[str, int, int, bool]]:
    """``n`` short texts, each with the start and end of a string and whether it is a secret; half of them are."""
    dice, rows = random.Random(seed), []
    for i in range(n):
        if i % 2:
            found = "".join(dice.choice(string.digits) if c == "#" else c for c in dice.choice(HARMLESS))
            before, after = dice.choice(("", "see ", "in the file ", "on ")), dice.choice(("", " and", ", then"))
        else:
            found = "".join(dice.choices(dice.choice(ALPHABETS), k=dice.randint(16, 72)))
            before, after = dice.choice(PLACES).split("{}")
        rows.append((before + found + after, len(before), len(before) + len(found), i % 2 == 0))
    return rows
