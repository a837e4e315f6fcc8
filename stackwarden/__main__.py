"""Entry point for `python -m stackwarden` and for `spark-submit`."""

from stackwarden.cli import main

if __name__ == "__main__":
    main()
