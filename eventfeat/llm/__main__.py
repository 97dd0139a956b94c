"""Run a corpus job from the command line: `python -m eventfeat.llm JOB --data FOLDER ...`."""

from functools import partial

from eventfeat import cli
from eventfeat.jobs import discover_jobs
from eventfeat.llm import jobs

JOBS = discover_jobs(jobs)
main = partial(cli.main, jobs=JOBS)

if __name__ == "__main__":
    main()
