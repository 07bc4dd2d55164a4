"""Apply one corpus operator to a Parquet table, and write its result as a new one."""

import argparse
from collections.abc import Sequence

from flowtally.llm.exact_dedup import drop_copies
from flowtally.llm.licenses import scan_licenses
from flowtally.llm.line_dedup import drop_recurring_lines, recurring_templates
from flowtally.llm.packing import pack_sequences
from flowtally.llm.quality import ablations, build_ledger, keep_passing
from flowtally.llm.secret_scan import find_secrets, redact_secrets
from flowtally.llm.sentence_pieces import decode_pieces, encode_pieces
from flowtally.llm.simhash import drop_near_duplicates
from flowtally.llm.substring_dedup import remove_repeated_passages
from flowtally.llm.token_counts import count_tokens
from flowtally.session import build_session
from flowtally.sources.files import require_absent

_JOBS = {
    "measure-quality": (
        build_ledger,
        "Write the ledger of measurements and failed rules.",
    ),
    "ablate-rules": (ablations, "From a ledger, tell what each rule costs."),
    "filter-quality": (keep_passing, "Keep the documents that pass all rules."),
    "drop-copies": (
        drop_copies,
        "Keep one of the texts that are equal apart from blanks.",
    ),
    "drop-near-copies": (
        drop_near_duplicates,
        "Keep one document of each class of near copies.",
    ),
    "remove-passages": (
        remove_repeated_passages,
        "Cut out what an earlier document has too.",
    ),
    "list-templates": (
        recurring_templates,
        "List the line templates that documents share.",
    ),
    "drop-lines": (drop_recurring_lines, "Drop the lines with such a template."),
    "find-secrets": (find_secrets, "Tell where credentials stand."),
    "redact-secrets": (redact_secrets, "Replace credentials by a placeholder."),
    "scan-licenses": (scan_licenses, "Tell which license notices stand where."),
}
_TOKENIZING_JOBS = {
    "count-tokens": (count_tokens, "Count each document's tokens."),
    "pack": (pack_sequences, "Pack the documents into training sequences."),
    "encode": (encode_pieces, "Turn texts into SentencePiece ids."),
    "decode": (decode_pieces, "Turn SentencePiece ids into texts."),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Exceptions propagate, so the process exits with a non-zero status on failure."""
    args = _build_parser().parse_args(argv)
    spark = build_session()
    require_absent(spark, args.output)
    tokenizer_args = [args.tokenizer] if "tokenizer" in args else []
    args.operator(spark.read.parquet(args.input), *tokenizer_args).write.parquet(
        args.output
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="flowtally.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, title="jobs", metavar="JOB")
    for name, (operator, help_text) in (_JOBS | _TOKENIZING_JOBS).items():
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(operator=operator)
        subparser.add_argument(
            "--input", required=True, help="the Parquet table to read"
        )
        subparser.add_argument(
            "--output", required=True, help="the Parquet table to make"
        )
        if name in _TOKENIZING_JOBS:
            subparser.add_argument(
                "--tokenizer", required=True, help="its .json or .model file"
            )
    return parser
