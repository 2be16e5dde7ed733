"""Multi-zone DataFrame operators. None of them shuffles an entire zone of unknown size to a single task."""
