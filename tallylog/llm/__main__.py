"""Run a corpus plan from the command line: ``python -m tallylog.llm PLAN DATASET``."""

from argparse import ArgumentParser

from tallylog.llm import plans
from tallylog.session import get_session

PLANS = [
    plans.document_languages,
    plans.document_toxicity,
    plans.document_likelihoods,
    plans.document_token_counts,
    plans.document_fingerprints,
    plans.near_duplicate_groups,
    plans.url_verdicts,
    plans.best_matches,
    plans.source_mix,
    plans.packed_pieces,
]


def main(argv: list[str] | None = None) -> None:
    plans_by_name = {plan.__name__: plan for plan in PLANS}
    parser = ArgumentParser(
        "tallylog.llm", description="Prepare a text corpus for training."
    )
    parser.add_argument("plan", choices=list(plans_by_name))
    parser.add_argument("dataset", help="the folder of Parquet tables")
    parser.add_argument(
        "--output", help="a new folder for the result; else its top is printed"
    )
    args = parser.parse_args(argv)
    result = plans_by_name[args.plan](get_session(), args.dataset)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
