"""Entry point for the corpus CLI: ``python -m rillway.llm``."""

from rillway.cli import main
from rillway.llm.commands import build_corpus_parser

main(parser=build_corpus_parser())
