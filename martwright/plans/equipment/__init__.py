"""The equipment master and the equipment installation hierarchy."""
