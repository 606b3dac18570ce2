"""Entry point for ``python -m gradelake.llm``."""

from gradelake.llm.cli import main

if __name__ == "__main__":
    main()
