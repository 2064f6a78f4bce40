"""Run a corpus job from the command line: ``python -m chalkline.llm exact_duplicates --data-dir /tables``."""

from chalkline.__main__ import main
from chalkline.llm import (
    bpe,
    chat,
    exact_dedup,
    fingerprints,
    html_text,
    jaccard,
    language,
    packing,
    periodic_runs,
    privacy,
    sharding,
    spelling,
    toxicity,
)

JOB_MODULES = (
    *(privacy, exact_dedup, jaccard, fingerprints, periodic_runs, spelling),
    *(toxicity, language, html_text, chat, bpe, packing, sharding),
)

if __name__ == "__main__":
    main(modules=JOB_MODULES)
