"""Entry point for the training data CLI."""

from tallymill.llm.cli import main

if __name__ == "__main__":
    main()
