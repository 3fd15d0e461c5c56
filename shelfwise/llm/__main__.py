"""Command-line interface for the corpus jobs: ``python -m shelfwise.llm JOB --input FOLDER``."""

from shelfwise import cli
from shelfwise.llm import jobs

TOKENIZER_OPTION = (
    "--tokenizer",
    {"metavar": "FILE", "help": "a tokenizer's path, or its name in TOKENIZER_DIR"},
)

if __name__ == "__main__":
    cli.main(
        modules=[jobs], job_options=cli.JOB_OPTIONS | {"tokenizer": TOKENIZER_OPTION}
    )
