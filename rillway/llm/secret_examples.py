"""Synthetic credentials and hard negatives, injected into real text to train the secret tagger.

No labelled corpus of leaked keys is available, nor should one be collected. All values are randomly generated.
"""

import string
from random import Random

_HEX = "0123456789abcdef"
_ALNUM = string.ascii_letters + string.digits
# Each key is a template field that expands to random characters from the corresponding alphabet.
_ALPHABETS = {
    "d": string.digits,
    "h": _HEX,
    "l": string.ascii_lowercase,
    "c": string.ascii_uppercase,
    "u": string.ascii_uppercase + string.digits,
    "a": _ALNUM,
    "b": _ALNUM + "+/",
    "w": _ALNUM + "-_",
    "s": "!#$%&*?@",
}

# Templates for keys that are recognizable without context.
_KEY_TEMPLATES = (
    "ghp_{a:36}",
    "glpat-{w:20}",
    "sk-{a:32-48}",
    "sk_live_{a:24}",
    "hf_{a:34}",
    "npm_{a:36}",
    "AIza{w:35}",
    "AKIA{u:16}",
    "ASIA{u:16}",
    "xoxb-{d:11}-{d:12}-{a:24}",
    "eyJ{w:20-33}.eyJ{w:20-60}.{w:43}",
    "{l:2-4}_{a:24-40}",
    "{a:24-64}",
    "{b:40}",
    "{b:43}=",
    "{h:32-64}",
)
# Templates for values that can only be identified as secrets from their context.
_PASSWORD_TEMPLATES = (
    "{a:8-20}",
    "{h:12-30}",
    "{c:1}{l:3-8}{d:2-4}{s:1}",
    "{l:4-8}{d:1-4}",
    "{a:4-8}{s:1}{a:3-8}",
    "{u:10-24}",
)
_SECRET_NAMES = (
    "password",
    "passwd",
    "pwd",
    "pass",
    "passphrase",
    "secret",
    "client_secret",
    "token",
    "auth_token",
    "api_key",
    "apiKey",
    "access_key",
    "private_key",
    "key",
    "auth",
    "credentials",
)
_SECRET_CONTEXTS = (
    "NAME=VALUE",
    "NAME = VALUE",
    'NAME = "VALUE"',
    "NAME: VALUE",
    "NAME: 'VALUE'",
    '"NAME": "VALUE",',
    "--NAME VALUE",
    "\nexport NAME=VALUE\n",
    "the NAME is VALUE",
    "my NAME is VALUE.",
    "Authorization: Bearer VALUE",
    "postgres://admin:VALUE@db.example.com/main",
)
# Hard negatives that resemble secrets: ids, versions, addresses, timestamps, numbers and code identifiers.
_NON_SECRET_TEMPLATES = (
    "{h:8}-{h:4}-4{h:3}-a{h:3}-{h:12}",
    "{h:7-12}",
    "v{d:1}.{d:1-2}.{d:1-2}",
    "{d:2}.{d:1-3}.{d:1-2}.{d:1-3}",
    "{l:3-8}.{d:2}@mail{d:1}.example.com",
    "https://example.com/{l:3-9}/{l:3-9}{d:1-3}.html",
    "+1 ({d:3}) 555-{d:4}",
    "20{d:2}-{d:2}-{d:2}T{d:2}:{d:2}:{d:2}Z",
    "{d:1-19}",
    "#{h:6}",
    "{c:2-3}-{d:3-6}",
    "{c:1-3}{d:1-4}",
    "{l:3-8}{d:1-4}",
    "{l:3-6}{c:1}{l:3-9}{c:1}{l:3-9}{c:1}{l:3-9}",
    "{c:3-9}_{c:3-9}",
    "{l:3-9}_{l:3-9}_{l:3-12}",
    "{l:20-40}",
    "{c:4-20}",
)
_NON_SECRET_CONTEXTS = (
    "VALUE",
    "VALUE",
    "VALUE,",
    "(VALUE)",
    "id=VALUE",
    "commit VALUE",
    '"id": "VALUE",',
    "x = VALUE",
)
_PLACEHOLDER_TEMPLATES = (
    "None",
    "required",
    "not set",
    "${{{c:3-8}_KEY}}",
    "<your-{l:3-8}>",
    "get_{l:4-8}()",
    "***",
    "{l:2-7}",
)


class _RandomChars:
    """Formats as a random string. The format spec sets the length: ``8``, or ``8-20`` for a range."""

    def __init__(self, rng: Random, alphabet: str) -> None:
        self._random, self._alphabet = rng, alphabet

    def __format__(self, format_spec: str) -> str:
        min_length, _, max_length = format_spec.partition("-")
        return "".join(
            self._random.choices(
                self._alphabet,
                k=self._random.randint(int(min_length), int(max_length or min_length)),
            )
        )


def inject_synthetic_secrets(
    text: str, seed: int, num_snippets: int
) -> tuple[str, list[tuple[int, int]]]:
    """Insert ``num_snippets`` random snippets between words. Return the new text and each secret's (start, end)."""
    rng, words = Random(seed), text.split(" ")
    positions = sorted(rng.randint(0, len(words)) for _ in range(num_snippets))
    augmented = " ".join(words[: positions[0]])
    secret_spans = []
    for start, stop in zip(positions, [*positions[1:], len(words)], strict=True):
        context, value, is_secret = _generate_snippet(rng)
        prefix, suffix = context.split("VALUE")
        augmented = f"{augmented} {prefix}" if augmented else prefix
        if is_secret:
            secret_spans.append((len(augmented), len(augmented) + len(value)))
        augmented = " ".join([augmented + value + suffix, *words[start:stop]])
    return augmented, secret_spans


def _generate_snippet(rng: Random) -> tuple[str, str, bool]:
    def generate_value(*templates: str) -> str:
        return rng.choice(templates).format(
            **{
                field: _RandomChars(rng, alphabet)
                for field, alphabet in _ALPHABETS.items()
            }
        )

    name = rng.choice([str, str, str.upper, str.capitalize, "db_{}".format])(
        rng.choice(_SECRET_NAMES)
    )
    secret_context = rng.choice(_SECRET_CONTEXTS).replace("NAME", name)
    match rng.choices(
        ["key", "password", "key file", "harmless", "placeholder"], [25, 25, 2, 38, 10]
    )[0]:
        case "key":
            return (
                rng.choice(
                    [secret_context, rng.choice(_NON_SECRET_CONTEXTS), "VALUE."]
                ),
                generate_value(*_KEY_TEMPLATES),
                True,
            )
        case "password":
            return secret_context, generate_value(*_PASSWORD_TEMPLATES), True
        case "key file":
            label = rng.choice(["", "RSA ", "EC ", "OPENSSH "]) + "PRIVATE KEY"
            pem_context = f"\n-----BEGIN {label}-----\nVALUE\n-----END {label}-----\n"
            return pem_context, generate_value("{b:64}\n{b:64}\n{b:9-42}=="), True
        case "harmless":
            return (
                rng.choice(_NON_SECRET_CONTEXTS),
                generate_value(*_NON_SECRET_TEMPLATES),
                False,
            )
        case _:
            return secret_context, generate_value(*_PLACEHOLDER_TEMPLATES), False
