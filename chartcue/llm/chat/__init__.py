"""Chat data for fine-tuning: normalize records of any layout to turns and render training text."""
