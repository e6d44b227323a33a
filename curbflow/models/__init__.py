"""Models trained on trip data, each with a training step and a scoring step."""
