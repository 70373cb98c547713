SELECT * FROM profile_versions
