"""A stub text model for dry runs of inference jobs, with no endpoint or cost."""

import json
import re

CONTEXT_CHARS = 2_000

_LONG_WORD_PATTERN = re.compile("[A-Za-z]{11,}")


def long_words(request: str) -> str:
    """Return the request's long words as a JSON array, as a heuristic for drug names.

    Like a real model, it rejects a request that exceeds its context window.
    """
    if len(request) > CONTEXT_CHARS:
        raise ValueError(
            f"{len(request)} characters exceed the context of {CONTEXT_CHARS}"
        )
    return json.dumps(_LONG_WORD_PATTERN.findall(request), separators=(",", ":"))
