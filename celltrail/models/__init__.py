"""Models of call drops, mobility, load and caller behaviour, trained and scored with Spark."""

#: Default train/test cutoff, 2023-10-02 00:00 UTC. Models train before it and predict from it on.
TRIAL_CUTOFF = 1_696_204_800
