"""Command line for the scoring stream.

    python -m leadlens.streaming --model <saved model> --landing <landed lead files> --out <output folder>
        [--max-files-per-trigger 1] [--trigger "30 seconds"]

Without ``--trigger`` the stream scores what has landed and stops; with it, the
stream keeps running until stopped.  Scores go to ``<out>/scores`` and rows with a
negative visit count to ``<out>/quarantine``, both checkpointed under ``<out>``.
"""

from __future__ import annotations

import argparse

from leadlens.session import build_session
from leadlens.streaming import jobs


def main(argv: list[str] | None = None) -> None:
    ap = argparse.ArgumentParser(prog="python -m leadlens.streaming", description="Score landed lead files")
    ap.add_argument("--model", required=True, help="path of the saved lead model")
    ap.add_argument("--landing", required=True, help="folder where lead files land")
    ap.add_argument("--out", required=True, help="output folder for scores, quarantine and checkpoints")
    ap.add_argument("--max-files-per-trigger", type=int, default=1)
    ap.add_argument("--trigger", default=None, help='processing-time interval, e.g. "30 seconds"')
    args = ap.parse_args(argv)
    spark = build_session("leadlens-score-stream")
    scores = jobs.stream_score_arrivals(spark, args.model, args.landing, args.out,
                                        args.max_files_per_trigger, args.trigger)
    if args.trigger is None:
        print(f"{scores.count()} scores in {args.out}/scores")
    else:
        for q in spark.streams.active:
            q.awaitTermination()


if __name__ == "__main__":
    main()
