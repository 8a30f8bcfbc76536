"""Entry point for ``python -m riskweir.llm`` and ``spark-submit``."""

from riskweir.llm.cli import main

if __name__ == "__main__":
    main()
