from hypothesis import settings

# The first call may need to import Arrow's kernels, which would exceed Hypothesis's default deadline.
settings.register_profile("patient", deadline=None)
settings.load_profile("patient")
