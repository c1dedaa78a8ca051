"""Farm survey pipeline: extract and preprocess responses, then predict which farmers are highly concerned."""
