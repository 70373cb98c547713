"""Models trained on posts, human labels and the follow graph."""
