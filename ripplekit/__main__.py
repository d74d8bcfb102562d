"""``python -m ripplekit JOB DATA_DIR [options]``"""

from ripplekit.cli import main

if __name__ == "__main__":
    main()
