"""Synthetic labelled examples used to bootstrap every secret detector.

A corpus has no labelled hard negatives and few examples of the rarer secret types, so both are
generated here from their formats. Every value is random, and none is a real credential.
"""

from __future__ import annotations

import random
import uuid
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from tillhouse.llm.secret_network import Candidate

_ALPHANUMERIC = ascii_letters + digits
# Token prefixes used by well-known services.
_TOKEN_PREFIXES = (
    "ghp_",
    "glpat-",
    "xoxb-",
    "sk_live_",
    "sk-",
    "AIza",
    "hf_",
    "npm_",
    "eyJ",
    "SG.",
)
# (prefix, suffix) pairs that surround a value.
_SECRET_CONTEXTS = (
    ('client_secret: "', '"'),
    ("export API_KEY=", "\n"),
    ("Authorization: Bearer ", "\n"),
    ("private_key = '", "'"),
    ('"auth": "', '",'),
    ("db_pass=", " "),
    ("pwd: ", "\n"),
    ("passphrase = ", "\n"),
    ("postgres://admin:", "@db:5432"),
)
_NON_SECRET_CONTEXTS = (
    ('id: "', '"'),
    ("name = ", "\n"),
    ("see ", " "),
    ("(", ")"),
    ("sort_key=", " "),
)
_PLACEHOLDERS = (
    "changeme",
    "xxxxxxxxxxxx",
    "********",
    "<your-key-here>",
    "${API_KEY}",
    "required",
)
_WORDS = """
    the of and to in is for with user file data config request handler report value index server
    image update version account service default manager release example window buffer format
""".split()


def _random_string(
    draw: random.Random, alphabet: str, min_length: int, max_length: int
) -> str:
    return "".join(draw.choices(alphabet, k=draw.randint(min_length, max_length)))


def _random_word(draw: random.Random) -> str:
    if draw.random() < 0.5:
        return draw.choice(_WORDS)
    letter_groups = ("bcdfghklmnnprrsstttvwxz", "aeeiouy") * draw.randint(1, 4)
    return "".join(_random_string(draw, letters, 1, 2) for letters in letter_groups)


def _random_token(draw: random.Random) -> str:
    return draw.choice(
        (
            draw.choice(_TOKEN_PREFIXES) + _random_string(draw, _ALPHANUMERIC, 20, 48),
            _random_string(draw, _ALPHANUMERIC + draw.choice(("", "+/", "-_")), 20, 64),
            draw.choice(("ASIA", ""))
            + _random_string(draw, ascii_uppercase + "234567", 16, 32),
        )
    )


def _random_password(draw: random.Random) -> str:
    word_password = (
        _random_word(draw).title()
        + _random_string(draw, digits, 1, 4)
        + draw.choice("!#$%*")
    )
    alphabet = draw.choice(
        (_ALPHANUMERIC + "!#$%&*", ascii_lowercase + digits, "abcdef" + digits)
    )
    return draw.choice((word_password, _random_string(draw, alphabet, 10, 24)))


def _random_name_part(draw: random.Random) -> str:
    """Generate one component of a path, file name or identifier."""
    words = [_random_word(draw) for _ in range(draw.choice((1, 1, 2, 3)))]
    number = _random_string(draw, digits, 1, 4)
    acronym = _random_string(draw, ascii_lowercase, 1, 4)
    return draw.choice(
        (
            words[0],
            words[0] + "".join(map(str.title, words[1:])),
            draw.choice(("", acronym.upper())) + "".join(map(str.title, words)),
            draw.choice((words[0], acronym)) + number[:2],
            acronym,
            draw.choice((number, ".".join(number))),
        )
    )


def _random_hard_negative(draw: random.Random) -> str:
    words = [_random_word(draw) for _ in range(draw.randint(2, 4))]
    number = _random_string(draw, digits, 1, 4)
    if draw.random() < 0.5:
        parts = (
            draw.choice("//._-") + _random_name_part(draw)
            for _ in range(draw.randint(1, 6))
        )
        return draw.choice((words[0], _random_name_part(draw))) + "".join(parts)
    return draw.choice(
        (
            words[0] + "".join(map(str.title, words[1:])) + draw.choice(("", number)),
            "".join(words).title() + draw.choice(("", ".")) + number,
            "_".join(_random_name_part(draw) for _ in words).upper(),
            draw.choice((str.lower, str.capitalize))(
                f"{words[0]}{number[0]}{words[1]}"
            ),
            f"{draw.random() * 10 ** draw.randint(-40, 40):.17{draw.choice('eE')}}",
            f"//www.{words[0]}.org/{number}/{'-'.join(words[1:])}.html",
            f"{words[0]}{number[0]}.{words[1]}.{draw.choice(('com', 'org', 'net'))}",
            f"{words[0][:3].upper()}-{draw.randint(1990, 2030)}-{_random_string(draw, digits, 6, 10)}",
            str(uuid.UUID(int=draw.getrandbits(128), version=4)),
        )
    )


def generate_training_examples(
    num_examples: int, seed: int
) -> list[tuple[Candidate, bool]]:
    """Generate alternating secret and non-secret examples, embedded in config snippets or prose."""
    draw, examples = random.Random(seed), []
    for i in range(num_examples):
        is_secret = i % 2 == 0
        context_selector = draw.random()
        if context_selector < 0.4:
            prefix, suffix = draw.choice(_SECRET_CONTEXTS)
            generators = (
                (_random_token, _random_password)
                if is_secret
                else (_random_hard_negative, _random_placeholder)
            )
            value = draw.choice(generators)(draw)
        else:
            prefix, suffix = (
                draw.choice(_NON_SECRET_CONTEXTS)
                if context_selector < 0.6
                else ("", " ")
            )
            value = (_random_token if is_secret else _random_hard_negative)(draw)
        examples.append(
            (
                Candidate(
                    _random_text(draw) + prefix, value, suffix + _random_text(draw)
                ),
                is_secret,
            )
        )
    return examples


def _random_placeholder(draw: random.Random) -> str:
    return draw.choice(
        (draw.choice(_PLACEHOLDERS), _random_word(draw), f"self.{_random_word(draw)}")
    )


def _random_text(draw: random.Random) -> str:
    separators = draw.choices(
        (" ", ", ", ". ", ".\n"), (8, 1, 1, 1), k=draw.choice((0, 2, 6, 6))
    )
    text = "".join(_random_word(draw) + separator for separator in separators)
    return draw.choice((text, text, text.title(), text.upper(), text.replace("e", "é")))
