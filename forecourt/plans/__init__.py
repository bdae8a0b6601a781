"""Pipeline orchestration: the model of facts and marts, its build, and the scheduled refresh."""
