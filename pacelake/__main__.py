"""Entry point for ``python -m pacelake`` and for ``spark-submit``."""

from pacelake.cli import main

if __name__ == "__main__":
    main()
