"""Entry point for spark-submit: ``spark-submit submit.py table --lake ...``."""

from oreflow.cli import main

if __name__ == "__main__":
    main()
